"""How the words of each source differ from those of the other sources of its language.

A document is cut into terms by one pass of `bytes.translate`, which lowers ASCII letters and
turns every other ASCII character into a space, and `bytes.split`; a Counter gives the
frequency of its terms. From there on only (language, source, term) counts are handled.

The measure is the chi-squared distance of smoothed term shares. Shares are whole numbers
out of a thousand million, so sums are exact and don't depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
#: Up to so many (language, source) pairs go to every task; beyond, they are joined by shuffle.
BROADCAST_SOURCES = 100_000
#: Each byte as it stands in a term: letters in lower case, bytes of characters outside ASCII
#: as they are, and a space for all others.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
PAIR_SUMS = "lang string, item int, other int, value long"


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, count): one row for each distinct term of each document.

    A term is a run of ASCII letters and characters outside ASCII; A to Z are lowered, no
    other letter is. Null texts, languages and sources count as empty ones.
    """

    @F.arrow_udf("array<struct<term: string, count: bigint>>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            ends, terms, counts = [0], [], []
            for text in batch:
                found = Counter((text.as_py() or "").encode().translate(TERM_BYTES).split())
                terms += found
                counts += found.values()
                ends.append(len(terms))
            rows = pa.StructArray.from_arrays([pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["term", "count"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    named = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    return named.select("lang", "source", F.inline(count("text")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact at any size."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", whole(count + 1) * F.lit(SCALE).cast("decimal(10,0)"), whole(total + terms)) + 1


def _distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q); shares are at most SCALE + 1, so the square fits."""
    return F.call_function("div", (p - q) * (p - q), q)


def _term_shares(documents: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """One row for each kept term of a language with the shares of its sources, and one row
    for each language with all of its sources."""
    counts = term_counts(documents).groupBy("lang", "source", "term").agg(F.sum("count").alias("n"), F.count("*").alias("documents"))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("own"))
    kept = kept.where(F.col("documents") >= min_documents).drop("documents").checkpoint()

    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = kept.select("lang", F.inline("own")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = groups.join(totals, ["lang", "source"], "left").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    languages = sources.join(terms, "lang", "left").select("lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total")).checkpoint()

    held = languages.agg(F.coalesce(F.sum(F.size("sources")), F.lit(0))).first()[0]
    joined = kept.join(F.broadcast(languages) if held <= BROADCAST_SOURCES else languages, "lang")
    place = lambda source: F.array_position(F.col("sources")["source"], source).cast("int") - 1
    own = lambda s: F.struct(place(s["source"]).alias("item"), s["source"].alias("source"), _share(s["n"], F.get(F.col("sources")["n"], place(s["source"])), F.col("terms")).alias("p"))
    return joined.select(
        "lang", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("q"), F.transform("own", own).alias("own"),
        F.transform("sources", lambda s: _share(F.lit(0), s["n"], F.col("terms"))).alias("absent"),
    ), languages


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of every source from every other one over the terms of this task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(names):
            rows = batch.filter(pa.array(names == lang))
            size = len(rows.column("absent")[0])
            total = sums.setdefault(lang, np.zeros((size, size), np.int64))
            step = max(1, 1_000_000 // size)
            for part in (rows.slice(low, step) for low in range(0, len(rows), step)):
                shares = part.column("absent").flatten().to_numpy().reshape(-1, size).copy()
                items = part.column("items")
                shares[np.repeat(np.arange(len(part)), items.value_lengths().to_numpy()), items.flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
                for item in range(size):
                    apart = shares[:, item, None] - shares
                    total[item] += (apart * apart // shares).sum(0)
    for lang, total in sums.items():
        for item, row in enumerate(total):
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(row), "item": pa.array([item] * len(row), pa.int32()), "other": pa.array(range(len(row)), pa.int32()), "value": row})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from the others, and
    which terms set it apart.

    A language keeps the terms that at least `min_documents` of its documents hold. With p the
    share of a term in the source, a row of part 'pair' gives the sum of (p - q)^2 / q over all
    kept terms, q being the share in the source `item`; there is a row for every other source
    of the language, and 0 where no term was kept. Part 'term' lists the `top_terms` terms with
    the largest (p - q)^2 / q among those that are commoner in the source than in the whole
    language. Ranks start at 1; ties go by item. An empty table gives no rows.

    Each task holds the sums of all pairs of sources of a language, which is also the size of
    the result.
    """
    terms, languages = _term_shares(documents, min_documents)
    apart = terms.select("lang", F.col("term").alias("item"), "q", F.inline("own").alias("_place", "source", "p")).where("p > q")
    apart = apart.select("lang", "source", F.lit("term").alias("part"), "item", _distance(F.col("p"), F.col("q")).alias("value"))

    sums = terms.select("lang", "absent", F.col("own")["item"].alias("items"), F.col("own")["p"].alias("shares")).mapInArrow(_pair_sums, PAIR_SUMS)
    sums = sums.groupBy("lang", "item", "other").agg(F.sum("value").alias("value"))
    names = F.col("sources")["source"]
    pairs = languages.select("lang", "sources", F.posexplode(names).alias("item", "source")).select("lang", "item", "source", F.posexplode(names).alias("other", "name"))
    pairs = pairs.where("item <> other").join(sums, ["lang", "item", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("name").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(apart).where(F.col("rank") <= top_terms))
