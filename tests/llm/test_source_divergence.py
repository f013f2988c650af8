"""Divergence of sources against a plain recount of texts made up for the tests."""

import random
import re
from collections import Counter

from martlet.llm.source_divergence import source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def recount(rows, min_documents, top):
    rows = [[v or "" for v in row] for row in rows]
    terms = [Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))) for text, _, _ in rows]
    result = set()
    for lang in {lang for _, lang, _ in rows}:
        own = [(source, found) for (_, of, source), found in zip(rows, terms) if of == lang]
        held = Counter(term for _, found in own for term in found)
        kept = [term for term, n in held.items() if n >= min_documents]

        def shares(found):
            total = Counter()
            for f in found:
                total.update(f)
            n = sum(total[t] for t in kept)
            return {t: (1 + 10**9 * (total[t] + 1) // (n + len(kept)), total[t]) for t in kept}

        every, sources = shares([f for _, f in own]), sorted({s for s, _ in own})
        of = {s: shares([f for source, f in own if source == s]) for s in sources}
        far = lambda p, q: (p[0] - q[0]) ** 2 // q[0]
        for s in sources:
            pairs = [(sum(far(of[s][t], of[other][t]) for t in kept), other) for other in sources if other != s]
            apart = [(far(of[s][t], every[t]), t) for t in kept if of[s][t][1] and of[s][t][0] > every[t][0]]
            for part, values in (("pair", pairs), ("term", apart)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                result |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked[: None if part == "pair" else top])}
    return result


def divergence(spark, rows, **settings):
    documents = spark.createDataFrame([(*row, 1, "old") for row in rows], "text string, lang string, source string, n long, own string")
    got = [tuple(r) for r in source_divergence(documents, **settings).collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_equals_a_plain_recount(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices("Aa bb É éa c1c ß-ß x\x00y İ K 漢字".split(" "), k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", None])) for _ in range(60)]
    rows += [(None, "en", "empty"), ("", "fr", "only"), ("..", "fr", None)] + [("bb " * 30_000, "en", "s1")] + [("bb é", "en", "s2")] * 5
    assert divergence(spark, rows, top_terms=4) == recount(rows, 3, 4)


def test_sources_without_a_kept_term_are_at_distance_0(spark):
    assert divergence(spark, [("a", "en", "x"), ("b", "en", "y")]) == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}


def test_no_documents(spark):
    documents = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(documents).collect() == []
