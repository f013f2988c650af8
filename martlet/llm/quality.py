"""Document quality by attention over passages.

Labels exist for documents, but what makes a document bad often sits in a part of it. A
document is therefore a bag of passages: each is encoded by how it is written (kinds of
characters, punctuation, word lengths, repeated words), a gated attention network learns
from the document labels which passages matter, and the score comes from the weighted
mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text_bytes import chunks, hash_sample, mix, word_hashes

PASSAGE_BYTES = 1024
MAX_DOCUMENTS = 4_000
MAX_PASSAGES = 20_000
HIDDEN = 16


def _kinds() -> np.ndarray:
    """Byte -> upper case, lower case, digit, line end, other space, non-ASCII, or one
    kind for each punctuation character."""
    table, punctuation = np.zeros(256, np.int64), 6
    for b in range(256):
        c = chr(b)
        if b >= 0x80:
            table[b] = 5
        elif c.isalnum():
            table[b] = 2 if c.isdigit() else int(c.islower())
        elif c.isspace() or b < 0x20:
            table[b] = 3 if c == "\n" else 4
        else:
            table[b] = punctuation
            punctuation += 1
    return table


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS + 4


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features, row) of each passage; an empty text is one passage of zeros."""
    lengths = np.diff(offsets)
    per_row = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(per_row)])
    rows = np.repeat(np.arange(len(lengths)), per_row)
    at = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    passage = np.repeat(first[:-1], lengths) + at // PASSAGE_BYTES
    counts = np.bincount(passage * N_KINDS + KINDS[data], minlength=first[-1] * N_KINDS).reshape(-1, N_KINDS)
    features = np.zeros((first[-1], N_FEATURES), np.float32)
    features[:, :N_KINDS] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    words, word_row, starts = word_hashes(data, offsets)
    if len(words):
        own = passage[starts]
        n = np.maximum(np.bincount(own, minlength=first[-1]), 1)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])
        distinct = own[np.unique(mix(words + own.astype(np.uint64)), return_index=True)[1]]
        features[:, N_KINDS] = np.bincount(own, again, first[-1]) / n
        features[:, N_KINDS + 1] = np.bincount(distinct, minlength=first[-1]) / n
        features[:, N_KINDS + 2] = np.log1p(counts[:, :3].sum(1) / n)
        features[:, N_KINDS + 3] = 1
    return features, rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class AttentionModel:
    """Scaling of the features and the weights of encoder, attention gates and output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(x: np.ndarray, starts: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """All layers for passages `x`, whose documents begin at `starts`."""
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
    logits = (content * gate) @ w["attend"]
    a = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    a /= np.repeat(np.add.reduceat(a, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts, axis=0)
    return {"sizes": sizes, "h": h, "content": content, "gate": gate, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["out_bias"])}


def _gradients(x, y, starts, w, decay):
    f = _forward(x, starts, w)
    d_out = (f["p"] - y) / len(y)
    d_z = np.repeat(d_out[:, None] * w["out"], f["sizes"], axis=0)
    d_a = (d_z * f["h"]).sum(1)
    d_logits = f["a"] * (d_a - np.repeat(np.add.reduceat(f["a"] * d_a, starts), f["sizes"]))
    both = f["content"] * f["gate"]
    d_content = d_logits[:, None] * w["attend"] * f["gate"] * (1 - f["content"] ** 2)
    d_gate = d_logits[:, None] * w["attend"] * both * (1 - f["gate"])
    d_h = f["a"][:, None] * d_z + d_content @ w["content"].T + d_gate @ w["gate"].T
    d_in = d_h * (1 - f["h"] ** 2)
    found = {"encode": x.T @ d_in, "encode_bias": d_in.sum(0), "content": f["h"].T @ d_content, "gate": f["h"].T @ d_gate,
             "attend": both.T @ d_logits, "out": f["z"].T @ d_out, "out_bias": d_out.sum()}
    return {k: g + decay * w[k] for k, g in found.items()}


def _train(x: np.ndarray, y: np.ndarray, starts: np.ndarray, steps: int = 200, rate: float = 0.03, decay: float = 1e-4) -> AttentionModel:
    """Adam over the whole sample at each step; the same weights on every run."""
    mean, scale = x.mean(0), x.std(0) + 0.02
    x = (x - mean) / scale
    rng = np.random.default_rng(7)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": ()}
    w = {k: rng.normal(0, 0.3 / np.sqrt(max(s[0] if s else 1, 1)), s) * (not k.endswith("bias")) for k, s in shapes.items()}
    m, v = {k: 0.0 for k in w}, {k: 0.0 for k in w}
    for step in range(1, steps + 1):
        for k, g in _gradients(x, y, starts, w, decay).items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            w[k] = w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", max_documents: int = MAX_DOCUMENTS, max_passages: int = MAX_PASSAGES) -> AttentionModel | None:
    """Learn from the texts of `documents` whose doc_id has a 0/1 `label` in `labels`.

    The fit reads whole texts of at most `max_documents` labelled documents, chosen by
    the hash of their id. Their passages are encoded on the executors; the driver gets
    those features alone, and documents past `max_passages` passages in all (in the order
    of that hash) are left out of the fit. None comes back if no text has a label.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).cast("double").alias("_label"))
    sample = F.broadcast(hash_sample(known, "doc_id", max_documents))  # ids and labels of a bounded sample
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "_label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in chunks(batch.column("text")):
                features, row = _passages(data, offsets)
                sizes = np.bincount(row, minlength=len(offsets) - 1)
                ends = np.concatenate([[0], np.cumsum(sizes)]) * N_FEATURES * 4
                packed = features.astype(np.float32).tobytes()
                own = batch.slice(done, len(sizes))
                done += len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("_label"), pa.array(sizes, pa.int64()), pa.array([packed[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "label", "passages", "features"])

    encoded = rows.mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, label double, passages long, features binary")
    # Documents with more passages than this would leave no room for others.
    encoded = encoded.where(F.col("passages") <= max_passages // 20)
    encoded = encoded.withColumn("order", F.xxhash64("doc_id"))  # as in hash_sample
    table = encoded.toArrow().to_pandas().sort_values(["order", "doc_id", "passages"])
    table = table[table["passages"].cumsum() <= max_passages]
    if not len(table):
        return None
    x = np.frombuffer(b"".join(table["features"]), np.float32).reshape(-1, N_FEATURES).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(table["passages"])[:-1]]).astype(np.int64)
    return _train(x, table["label"].to_numpy(), starts)


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """`documents` with `score`, the probability of label 1 for the whole text.

    Null and empty texts count as one passage without characters. Without a model every
    score is 0.5. A column named score is replaced; all others stay.
    """
    if model is None:
        return documents.withColumn("score", F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            found = [np.zeros(0)]
            for data, offsets in chunks(batch):
                features, rows = _passages(data, offsets)
                starts = np.searchsorted(rows, np.arange(len(offsets) - 1))
                found.append(_forward((features - model.mean) / model.scale, starts, model.weights)["p"])
            yield pa.array(np.concatenate(found))

    return documents.withColumn("score", score("text"))
