"""Licence notices in texts by diagonal voting.

Every run of three words in a text is joined to the places where it stands in a licence
template. Each match votes for a diagonal, the text position at which the template would
begin. A copy puts all its votes on one diagonal; a copy with words left out or added
spreads them over neighbouring ones, which are merged. What share of the template got a
vote decides whether the notice counts, and whether the words that tell the licence from
similar ones are there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.words import gram_hash, words

GRAM = 3
MIN_COVERAGE = 0.75
MAX_SHIFT = 3

#: Phrases that name a licence wherever they stand word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

GNU_HEADER = "public license as published by the free software foundation"
CC_TERMS = (
    ("cc-by", "attribution"),
    ("cc-by-nc", "attribution_noncommercial"),
    ("cc-by-nc", "attribution_non_commercial"),
    ("cc-by-nc-nd", "attribution_noncommercial_noderivatives"),
    ("cc-by-nc-nd", "attribution_noncommercial_noderivs"),
    ("cc-by-nc-sa", "attribution_noncommercial_sharealike"),
    ("cc-by-nc-sa", "attribution_noncommercial_share_alike"),
    ("cc-by-nd", "attribution_noderivatives"),
    ("cc-by-nd", "attribution_noderivs"),
    ("cc-by-sa", "attribution_sharealike"),
    ("cc-by-sa", "attribution_share_alike"),
)

#: Notices that may be worded a little differently in a text: sentences of the standard headers
#: and licence texts, and the usual short forms. Words joined by _ tell a licence from its
#: relatives, so they must stand together in the text too.
NOTICES = (
    ("apache-2", "licensed under the apache_license version_2 0"),
    ("apache-2", "apache_license_2_0"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache_org_licenses_license_2_0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc_by_nc 4 0"),
    *((label, f"creative commons {terms}_{after}") for label, terms in CC_TERMS for after in ("1_0", "2_0", "2_5", "3_0", "4_0", "international", "license")),
    *((f"gpl-{n}", text) for n in (2, 3) for text in (
        f"gnu_general_public license version_{n}",
        f"gnu_general_public license v_{n}",
        f"gnu_general_public_license_v{n}",
        f"version_{n}_of_the_gnu_general_public license",
        f"gnu_general {GNU_HEADER} version_{n}",
        f"gnu_general {GNU_HEADER} either version_{n}")),
    ("lgpl", "gnu_lesser_general_public_license"),
    ("lgpl", "gnu_library_general_public_license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "mozilla_public license version_2_0"),
    ("mpl-2", "mozilla_public license v_2_0"),
    ("mpl-2", "mozilla_public_license_2_0"),
    ("proprietary", "all rights reserved"),
)


def _joined(text: str) -> tuple[str, list[int]]:
    """A template without its joints, and for each word run a bit set of the joints in it."""
    parts = text.replace("_", " _").split()
    joints = [at - 1 for at, word in enumerate(parts) if word[0] == "_"]
    runs = range(max(len(parts) - GRAM + 1, 0))
    return text.replace("_", " "), [sum(1 << i for i, at in enumerate(joints) if run <= at <= run + GRAM - 2) for run in runs]


def _template_grams(spark: SparkSession, templates) -> DataFrame:
    rows = [(i, label, *_joined(text)) for i, (label, text) in enumerate(templates)]
    split = spark.createDataFrame(rows, "template int, label string, phrase string, _joints array<long>").withColumn("_words", words(F.col("phrase")))
    grams = split.withColumn("n_grams", F.size("_words") - (GRAM - 1)).where("n_grams > 0")
    grams = grams.withColumn("all_joints", F.aggregate("_joints", F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))
    grams = grams.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1)))
    own = [F.get("_words", F.col("offset") + i).alias(f"_w{i}") for i in range(GRAM)]
    joints = F.coalesce(F.get("_joints", F.col("offset")), F.lit(0)).alias("joints")
    return grams.select("template", "label", "phrase", "n_grams", "all_joints", "offset", joints, gram_hash(F.col("_words"), F.col("offset"), GRAM).alias("gram"), *own)


def license_spans(documents: DataFrame, templates=PHRASES + NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, n_words, spans) for every row of `documents`.

    spans lists the notices found, by template: label, phrase, first_word and last_word
    of the stretch (words count from 0), coverage (0 to 1, the share of the template's
    word runs found there) and places, first_place and last_place: how often, and where
    first and last, the template stands there word for word. Texts that are null or hold
    no words have n_words 0 and no spans. Repeated rows stay apart. The templates are a
    short list in memory, so their word runs are broadcast.
    """
    grams = _template_grams(documents.sparkSession, templates)
    names = F.broadcast(grams.select("template", "label", "phrase", "n_grams", "all_joints").distinct())
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), "doc_id", words(F.col("text")).alias("_words"))
    rows = rows.select("_row", "doc_id", F.size("_words").cast("long").alias("n_words"), F.when(F.size("_words") > 0, F.col("_words")).otherwise(F.array(F.lit(""))).alias("_words"))
    at = rows.select("_row", "doc_id", "n_words", "_words", F.posexplode("_words").alias("_at", "_word"))
    met = at.join(F.broadcast(grams.drop("label", "phrase", "n_grams", "all_joints")), gram_hash(F.col("_words"), F.col("_at"), GRAM) == F.col("gram"), "left")
    same = reduce(Column.__and__, (F.get("_words", F.col("_at") + i) == F.col(f"_w{i}") for i in range(GRAM)))  # equal words, not just equal hashes
    votes = met.select("_row", "doc_id", "n_words", "offset", "joints", F.when(same, F.col("template")).alias("template"), F.when(same, F.col("_at") - F.col("offset")).alias("diagonal"))
    votes = votes.groupBy("_row", "doc_id", "n_words", "template", "diagonal").agg(F.count("template").alias("votes"), F.min("offset").alias("low"), F.max("offset").alias("high"), F.bit_or("joints").alias("joints"))
    votes = votes.join(names, "template", "left")
    near = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(near) > MAX_SHIFT
    whole = F.when(F.col("votes") == F.col("n_grams"), F.col("diagonal"))
    merged = votes.withColumn("_apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("_stretch", F.sum("_apart").over(near))
    stretches = merged.groupBy("_row", "doc_id", "n_words", "template", "_stretch").agg(
        F.min(F.col("diagonal") + F.col("low")).cast("long").alias("first_word"), F.max(F.col("diagonal") + F.col("high") + GRAM - 1).cast("long").alias("last_word"),
        F.least(F.lit(1.0), F.sum("votes") / F.max("n_grams")).alias("coverage"),
        (F.bit_or("joints") == F.max("all_joints")).alias("joined"),
        F.count(whole).alias("places"), F.min(whole).cast("long").alias("first_place"), F.max(whole).cast("long").alias("last_place"))
    span = F.struct("label", "phrase", "first_word", "last_word", "coverage", "places", "first_place", "last_place")
    found = F.when(F.col("template").isNotNull() & (F.col("coverage") >= min_coverage) & F.col("joined"), span)
    return stretches.join(names.drop("n_grams", "all_joints"), "template", "left").groupBy("_row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(found)).alias("spans")).drop("_row")
