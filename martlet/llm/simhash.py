"""Near-duplicate documents by SimHash fingerprints and their neighbours.

A bit of a fingerprint is set if more than half of the text's word shingles have it set
in their 64-bit hash, so texts that share most shingles get fingerprints that differ in
few bits. To link fingerprints that differ in at most 2r bits without comparing pairs,
all values at up to r differing bits of each whole fingerprint are enumerated. Two
fingerprints differ in at most 2r bits exactly if they meet at such a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components

BITS = 64
SEED = 42
BLOCK = 1 << 14


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def add_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`documents` with `fingerprint`, a 64-bit SimHash of the whole text as a long.

    Repeated shingles count each time. A text of fewer words than a shingle is one
    shingle; null texts and texts without words get 0.
    """

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch)
            yield pa.array(np.fromiter(found, np.uint64, len(batch)).view(np.int64))

    return documents.withColumn("fingerprint", fingerprint("text"))


def _flips(radius: int) -> list[int]:
    """Masks of up to `radius` bits, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(node, other) edges that join all fingerprints at `max_bits` or fewer bits.

    `prints` holds distinct (fingerprint, node). max_bits is even. Every fingerprint
    goes to the values around it (65 for 2 bits), the entries; those that meet at an entry
    are linked to the smallest node there, as they differ in `max_bits` at most. An entry can
    only be reached by the fingerprints around it, so no entry is ever large. The edges
    hold a path between any two linked fingerprints, not an edge for each pair.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number of bits")
    around = F.explode(F.array(*(F.lit(m) for m in _flips(max_bits // 2)))).alias("mask")
    entries = prints.select("fingerprint", "node", around).select((F.col("fingerprint").bitwiseXOR(F.col("mask"))).alias("entry"), "mask", "node")
    met = entries.withColumn("first", F.min(F.struct("node", "mask")).over(Window.partitionBy("entry")))
    distance = F.bit_count(F.col("mask").bitwiseXOR(F.col("first.mask")))
    return met.where((F.col("node") != F.col("first.node")) & (distance <= max_bits)).select("node", F.col("first.node").alias("other"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `documents`.

    component_id is the smallest doc_id that can be reached over fingerprints which
    differ in at most `max_bits` bits, the document itself included. Copies of a text
    share one fingerprint and count as one node, so a group of any size costs as much as
    one text. Rows without a doc_id get the component of their group, or null if nobody
    in it has an id. The fingerprints are written to the checkpoint folder once, so a
    lost executor doesn't cost another pass over the texts.
    """
    prints = add_fingerprint(documents.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(link_fingerprints(nodes.where("node is not null"), max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`documents` with the smallest doc_id of each near-duplicate group alone.

    Rows without a doc_id stay, and so do repeated rows of the document that is kept.
    """
    extra = near_duplicates(documents, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
