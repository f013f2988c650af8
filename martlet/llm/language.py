"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to two bytes deep with the counts of the
byte that followed. A context that has never seen a byte escapes to the next shorter
context; the escape probability grows with the number of distinct bytes the context has
seen (d / (n + d), with n observations of d bytes). A text belongs to the language whose
frozen tree gives it the shortest code.

Letters are compared in lower case and every run of other ASCII characters counts as one
kind of separator, so layout, digits and punctuation carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text_bytes import chunks, unused

SEPARATOR = 32
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Byte -> lower-case letter, byte of a non-ASCII character, or the separator."""
    table = np.full(256, SEPARATOR, np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalpha():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


SYMBOLS = _symbols()


@dataclass(frozen=True)
class LanguageTrees:
    """Code lengths in bits of a byte after two others, for all languages at once."""

    languages: tuple[str, ...]
    alphabet: np.ndarray  # byte -> symbol number; 0 is the separator, the last is unseen
    size: int  # of the alphabet
    bits: np.ndarray  # (symbol before last, last symbol, symbol) -> one column a language


def _contexts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """Number of (second last, last, current) symbol for each byte; every text begins
    after two separators."""
    symbols = table[data].astype(np.int64)
    last, second = np.zeros_like(symbols), np.zeros_like(symbols)
    last[1:], second[2:] = symbols[:-1], symbols[:-2]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    last[starts] = second[starts] = table[SEPARATOR]
    second[starts[starts + 1 < len(data)] + 1] = table[SEPARATOR]
    return (second * size + last) * size + symbols


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Symbols are numbered densely here to keep the counting array small.
    used = np.unique(SYMBOLS)
    table = np.searchsorted(used, SYMBOLS).astype(np.uint8)
    size = len(used)
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for number, language in enumerate(languages.dictionary.to_pylist()):
            rows = batch.column("text").filter(pa.compute.equal(languages.indices, number))
            counts = np.zeros(size**3, np.int64)
            for data, offsets in chunks(rows):
                found, n = np.unique(_contexts(data, offsets, table, size), return_counts=True)
                counts[found] += n
            found = np.flatnonzero(counts)
            gram = (used[found // size**2].astype(np.int64) << 16) | (used[found // size % size].astype(np.int64) << 8) | used[found % size]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(gram), pa.array(counts[found])], ["lang", "gram", "n"])


def fit_languages(documents: DataFrame) -> LanguageTrees:
    """Count the contexts of all `documents` (text, lang) and freeze them.

    Rows without a language or a text teach nothing. What comes to the driver is one
    count for each language and three-byte sequence that occurs: at most 155^3 a
    language, in practice some ten thousand, however many documents there are.
    """
    rows = documents.select("lang", "text").where("lang is not null and text is not null")
    counted = rows.mapInArrow(_count_grams, "lang string, gram long, n long")
    total = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, grams, n = (total.column(c).to_numpy(zero_copy_only=False) for c in ("lang", "gram", "n"))
    return _freeze(names, grams, n)


def _freeze(names: np.ndarray, grams: np.ndarray, n: np.ndarray) -> LanguageTrees:
    languages = tuple(sorted(set(names)))
    seen = np.unique(np.concatenate([grams & 255, [SEPARATOR]]))
    seen = np.concatenate([[SEPARATOR], seen[seen != SEPARATOR]])
    alphabet = np.full(256, len(seen), np.uint8)
    alphabet[seen] = np.arange(len(seen))
    alphabet = alphabet[SYMBOLS]
    size = len(seen) + 1
    bits = np.zeros((size, size, size, len(languages)), np.float32)
    for column, language in enumerate(languages):
        own = names == language
        counts = np.zeros((size, size, size))
        g = grams[own]
        np.add.at(counts, (alphabet[g >> 16], alphabet[(g >> 8) & 255], alphabet[g & 255]), n[own])
        p = np.full(size, 1 / size)  # below the shortest context all symbols are alike
        for level in (counts.sum((0, 1)), counts.sum(0), counts):
            total, kinds = level.sum(-1, keepdims=True), (level > 0).sum(-1, keepdims=True)
            known = total > 0
            spread = np.maximum(total + kinds, 1)
            escape = np.where(known, kinds / spread, 1.0)
            # An escape leaves only the symbols that this context has not seen.
            rest = np.where(level > 0, 0.0, p).sum(-1, keepdims=True)
            p = np.where(level > 0, level / spread, escape * p / np.maximum(rest, 1e-12))
        bits[..., column] = -np.log2(np.maximum(p, 1e-12))
    return LanguageTrees(languages, alphabet, size, bits.reshape(size**3, len(languages)))


def _classify(column: pa.Array, trees: LanguageTrees) -> tuple[list[str], np.ndarray]:
    names, scores = [], []
    for data, offsets in chunks(column):
        rows = len(offsets) - 1
        lengths = np.zeros((rows, len(trees.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            bits = trees.bits[_contexts(data, offsets, trees.alphabet, trees.size)]
            lengths[full] = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.float64)
        best = lengths.argmin(1)
        share = np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
        names += [trees.languages[k] for k in best]
        scores.append(1 / share)
    return names, np.concatenate(scores or [np.zeros(0)])


def identify_language(documents: DataFrame, trees: LanguageTrees) -> DataFrame:
    """`documents` with lang_pred and score, replacing columns of these names.

    score is the probability of lang_pred among the learned languages, all equally
    likely beforehand. Null texts and texts without a letter of any script get `und` and
    score 0, and so does every text if no language was learned. Repeated rows get equal results.
    """
    if not trees.languages:
        return documents.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = _classify(batch, shared.value)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    language = unused(documents, "language")
    found = documents.withColumn(language, classify("text"))
    lettered = F.col("text").rlike(r"\p{L}")
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col(language)["lang_pred"]).otherwise(UNKNOWN),
        "score": F.when(lettered, F.col(language)["score"]).otherwise(0.0)}).drop(language)
