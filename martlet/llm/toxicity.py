"""Toxicity scores from a sparse logistic regression over words in context.

A text is the set of its hashed words, word pairs and pairs that skip one word. The
weights are learned with FTRL-proximal: each coordinate has its own learning rate, and an
L1 penalty keeps the weight of every coordinate at exactly zero until the evidence for it
is strong. Only the weights that are left, sorted by hash, travel to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text_bytes import chunks, hash_sample, mix, word_hashes

BIAS = 0  # the coordinate that every text has
MAX_DOCUMENTS = 18_000
GROUP_DOCUMENTS = 3_000
AGREEMENT = 0.6
FILTER_BITS = 20


@dataclass(frozen=True)
class SparseWeights:
    """Coordinates in ascending order, the weight of each, and the bias."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(coordinate, row) of each word, word pair and pair around one word."""
    words, rows, _ = word_hashes(data, offsets)
    found, where = [words], [rows]
    for gap, salt in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = rows[gap:] == rows[:-gap]
        found.append(mix(words[:-gap] * np.uint64(salt) + words[gap:])[same])
        where.append(rows[gap:][same])
    return np.concatenate(found).view(np.int64), np.concatenate(where)


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha)


def _learn(texts: pa.Array, labels: np.ndarray, alpha: float, beta: float, l1: float, epochs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(coordinates, z, n): the state of FTRL after `epochs` passes over the texts."""
    documents = []
    for data, offsets in chunks(texts):
        found, rows = _features(data, offsets)
        found = found[np.argsort(rows, kind="stable")]
        ends = np.searchsorted(np.sort(rows), np.arange(len(offsets)))
        documents += [np.unique(np.append(found[a:b], BIAS)) for a, b in zip(ends[:-1], ends[1:])]
    coordinates, flat = np.unique(np.concatenate(documents), return_inverse=True)
    ends = np.cumsum([0, *map(len, documents)])
    penalty = np.where(coordinates == BIAS, 0, l1)
    z, n = np.zeros(len(coordinates)), np.zeros(len(coordinates))
    for _ in range(epochs):
        for i, label in enumerate(labels):
            k = flat[ends[i] : ends[i + 1]]
            w = _weights(z[k], n[k], alpha, beta, penalty[k])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[k] += gradient - (np.sqrt(n[k] + gradient**2) - np.sqrt(n[k])) / alpha * w
            n[k] += gradient**2
    return coordinates, z, n


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_documents: int = MAX_DOCUMENTS,
                 alpha: float = 2.0, beta: float = 1.0, l1: float = 3.0, epochs: int = 2) -> SparseWeights:
    """Learn from the texts of `documents` whose doc_id has a 0/1 `label` in `labels`.

    The fit reads at most `max_documents` labelled documents, chosen by the hash of
    their id, in groups of about GROUP_DOCUMENTS that learn side by side. Their states are
    added up: a word that is rare in each group gets a weight if the evidence of all groups
    together is strong. The first group asks for the whole penalty and each further one for
    AGREEMENT of it; a group reports only coordinates with that part of it at least. Few
    labels thus stay in one group, where rare words, such as the insults of a rare language,
    are seen often enough. The bias is the mean over the groups.
    Labels other than 0 and 1 are left out; an id labelled twice counts as 1 if any of
    its labels is. Without any labelled text every score is 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("_label"))
    sample = F.broadcast(hash_sample(known, "doc_id", max_documents))  # ids and labels of a bounded sample
    groups = max(1, -(-min(known.count(), max_documents) // GROUP_DOCUMENTS))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").withColumn("_shard", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def learn(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "text"]).sample(frac=1, random_state=7)
        found, z, n = _learn(pa.array(shard["text"], pa.string(), from_pandas=True), shard["_label"].to_numpy(float), alpha, beta, l1, epochs)
        strong = (np.abs(z) >= l1 * AGREEMENT) | (found == BIAS)
        return pd.DataFrame({"coordinate": found[strong], "z": z[strong], "n": n[strong], "w": _weights(z, n, alpha, beta, 0)[strong]})

    learned = rows.groupBy("_shard").applyInPandas(learn, "coordinate long, z double, n double, w double")
    merged = learned.groupBy("coordinate").agg(F.sum("z").alias("z"), F.sum("n").alias("n"), F.avg("w").alias("w")).toArrow().sort_by("coordinate")
    coordinates, z, n, w = (merged.column(c).to_numpy() for c in ("coordinate", "z", "n", "w"))
    weights = _weights(z, n, alpha, beta, l1 * (1 + AGREEMENT * (groups - 1)))
    own = (coordinates != BIAS) & (weights != 0)
    return SparseWeights(coordinates[own], weights[own], float(w[coordinates == BIAS].sum()))


def _score(column: pa.Array, model: SparseWeights, maybe: np.ndarray) -> np.ndarray:
    scores = []
    for data, offsets in chunks(column):
        found, rows = _features(data, offsets)
        near = maybe[found & (len(maybe) - 1)]  # most coordinates end here, in a small table
        found, rows = found[near], rows[near]
        at = np.minimum(np.searchsorted(model.coordinates, found), max(len(model.coordinates) - 1, 0))
        hit = model.coordinates[at] == found if len(found) else np.zeros(0, bool)
        once = np.unique(rows[hit] * max(len(model.weights), 1) + at[hit])  # a feature counts once a text
        row, at = np.divmod(once, max(len(model.weights), 1))
        total = model.bias + np.bincount(row, model.weights[at], len(offsets) - 1)
        scores.append(1 / (1 + np.exp(-np.clip(total, -60, 60))))
    return np.concatenate(scores or [np.zeros(0)])


def score_toxicity(documents: DataFrame, model: SparseWeights) -> DataFrame:
    """`documents` with `score`, the probability of label 1 for the whole text.

    Null and empty texts have no words and get the score of the bias alone. A column
    named score is replaced; all others stay. Repeated rows get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[model.coordinates & (len(maybe) - 1)] = True
        for batch in batches:
            yield pa.array(_score(batch, model, maybe))

    return documents.withColumn("score", score("text"))
