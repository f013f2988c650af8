"""Benchmark passages that leaked into documents.

A document can only hold a benchmark item, whole or slightly changed, where it shares a
run of five words with it. At the first shared run of each stretch, a window as long as
the item is laid over the document so that the run falls on its place in the item. The
window and the item get SimHash fingerprints over their word runs. Cutting fingerprints
into one more block than the bits that may differ leaves at least one block equal, so a
join on blocks finds every pair within that distance. The exact similarity of the word
runs, each counted as often as it occurs, then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.words import gram_hash, words

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in 13 bits on average, with a deviation of 3.2.
MAX_BITS = 28
BITS = 64
MAX_BROADCAST_ROWS = 500_000


def _fingerprint(gram: Column, count: Column) -> tuple[list[Column], Column]:
    """Sums to aggregate over an item's or window's runs, and the fingerprint from them.

    Each sum counts two bits at once, in the halves of a long: a run adds its count to a
    half if the bit is set in its hash.
    """
    half = BITS // 2
    sums = [F.sum(F.shiftrightunsigned(gram, i).bitwiseAND(F.lit((1 << half) + 1)) * count).alias(f"_bits{i}") for i in range(half)]

    def majority(ones: Column, bit: int) -> Column:
        return F.when(ones * 2 > F.col("runs"), F.lit((1 << bit) - (1 << BITS) * (bit == BITS - 1))).otherwise(F.lit(0))

    parts = []
    for i in range(half):
        parts += [majority(F.col(f"_bits{i}").bitwiseAND(F.lit((1 << half) - 1)), i), majority(F.shiftrightunsigned(F.col(f"_bits{i}"), half), i + half)]
    return sums, reduce(lambda a, b: a.bitwiseOR(b), parts)


def _blocks(fingerprint: Column, max_bits: int) -> Column:
    """(number, value) of max_bits + 1 blocks that cut the fingerprint."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value")) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))))


def _item_runs(benchmark: DataFrame) -> DataFrame:
    """One row for each run of five words in an item; equal rows of `benchmark` count once."""
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), words(F.col("text")).alias("_words"))
    items = items.where(F.size("_words") >= SHINGLE)
    at = items.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("_words") - SHINGLE)))
    return at.select("item_id", "item", "offset", F.size("_words").alias("length"), gram_hash(F.col("_words"), F.col("offset"), SHINGLE).alias("gram"), F.get("_words", F.col("offset") - 1).alias("before"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, item_id, first_word, similarity, differing_bits): where documents hold items.

    One row for each document and benchmark item (item_id, text) found in it, at the
    place where they are most alike; first_word counts from 0. The similarity of window
    and item is twice the runs of five words they share over the runs of both. Items
    under five words and null texts on either side take no part. Documents without a leak
    are not in the result. Rows that share a doc_id count as one document.

    The items' word runs are broadcast in parts of at most MAX_BROADCAST_ROWS rows; a
    benchmark of more runs costs one more pass over the documents for each such part.
    """
    runs = _item_runs(benchmark).checkpoint()
    parts = max(1, -(-runs.count() // MAX_BROADCAST_ROWS))
    texts = documents.select(F.monotonically_increasing_id().alias("_row"), "doc_id", words(F.col("text")).alias("_words"))
    at = texts.select("_row", "doc_id", "_words", F.posexplode("_words").alias("_at", "_word"))

    def windows(part: int) -> DataFrame:
        own = F.broadcast(runs.where(F.pmod("item", F.lit(parts)) == part))
        # The first shared run of a stretch is enough: the next ones give the same window.
        first = ~F.get("_words", F.col("_at") - 1).eqNullSafe(F.col("before")) | F.col("before").isNull()
        met = at.join(own, (gram_hash(F.col("_words"), F.col("_at"), SHINGLE) == F.col("gram")) & first)
        start = F.greatest(F.col("_at") - F.col("offset"), F.lit(0))
        return met.select("_row", "doc_id", "item", start.alias("start"), F.slice("_words", start + 1, F.col("length")).alias("_window"))

    window = ("_row", "doc_id", "item", "start")
    found = reduce(DataFrame.union, (windows(i) for i in range(parts))).dropDuplicates(list(window)).where(F.size("_window") >= SHINGLE)
    found = found.withColumn("_at", F.explode(F.sequence(F.lit(0), F.size("_window") - SHINGLE)))
    counted = found.groupBy(*window, gram_hash(F.col("_window"), F.col("_at"), SHINGLE).alias("gram")).agg(F.count("*").alias("n"))

    of_item = runs.groupBy("item", "item_id", "gram").agg(F.count("*").alias("n_item"))
    sums, fingerprint = _fingerprint(F.col("gram"), F.col("n_item"))
    items = of_item.groupBy("item", "item_id").agg(F.sum("n_item").alias("runs"), *sums).select("item", "item_id", F.col("runs").alias("item_runs"), fingerprint.alias("item_print"))

    sums, fingerprint = _fingerprint(F.col("gram"), F.col("n"))
    shared = F.sum(F.least("n", F.coalesce("n_item", F.lit(0)))).alias("shared")
    prints = counted.join(of_item.drop("item_id"), ["item", "gram"], "left").groupBy(*window).agg(F.sum("n").alias("runs"), shared, *sums)
    prints = prints.select(*window, "runs", "shared", fingerprint.alias("print"))

    near = prints.select("*", F.inline(_blocks(F.col("print"), max_bits))).join(items.select("*", F.inline(_blocks(F.col("item_print"), max_bits))), ["item", "block", "value"])
    bits = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    similarity = 2 * F.col("shared") / (F.col("runs") + F.col("item_runs"))
    close = near.select("doc_id", "item_id", "start", similarity.alias("similarity"), bits.alias("bits")).where((F.col("bits") <= max_bits) & (F.col("similarity") >= min_similarity))
    best = close.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "bits")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).cast("long").alias("first_word"), F.col("best.similarity").alias("similarity"), F.col("best.bits").alias("differing_bits"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that hold a benchmark item; rows without a doc_id stay."""
    leaked = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)
