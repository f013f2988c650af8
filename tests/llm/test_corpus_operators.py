"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm import bpe, components, decontamination, language, licenses, line_dedup, quality, simhash, token_counts, toxicity, vector_search

ODD = ["", None, "   \n", "...", "one", "Same text here twice over.", "Same text here twice over.", "ÀÉ İstanbul K ΑΣ 😀 x́", "a\x1cb\x00c", "long " * 20000]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def frame(spark, texts, langs=None):
    """Documents with a column that clashes with an operator's own."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, None, None, "old") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_language_is_right_on_held_out_texts_and_unknown_without_letters(spark):
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "éèüßk"}
    texts = [(words(i, 30, a), name) for i in range(60) for name, a in alphabets.items()]
    trees = language.fit_languages(frame(spark, [t for t, _ in texts[:90]], [n for _, n in texts[:90]]))
    got = language.identify_language(frame(spark, [t for t, _ in texts[90:]]), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [n for _, n in texts[90:]]
    found = [r.lang_pred for r in language.identify_language(frame(spark, ODD), trees).orderBy("doc_id").collect()]
    assert found[:4] == ["und"] * 4 and "und" not in found[4:]


def test_symbols_digits_and_spaces_of_any_script_are_no_language(spark):
    trees = language.fit_languages(frame(spark, [words(1, 30), "éèüß " * 9], ["aa", "bb"]))
    texts = ["😀 🎉", "— – …", "“ ” ‘ ’", "\u00a0\u3000", "٣٤٥ ४५", "“é”", "漢"]
    got = language.identify_language(frame(spark, texts), trees).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in got] == [r.score == 0 for r in got] == [True] * 5 + [False] * 2


def test_code_length_is_that_of_the_context_tree():
    trees = language._freeze(np.array(["xx"] * 2), np.array([(32 << 16) | (32 << 8) | 97, (32 << 16) | (97 << 8) | 98]), np.array([3, 1]))
    a, b, space = trees.alphabet[97], trees.alphabet[98], trees.alphabet[32]
    bits = trees.bits.reshape(trees.size, trees.size, trees.size)
    assert bits[space, space, a] == pytest.approx(-np.log2(3 / 4), abs=1e-5)  # seen three times, one escape
    assert bits[space, a, b] == pytest.approx(1, abs=1e-5)
    assert np.exp2(-bits[space, space]).sum() == pytest.approx(1, abs=1e-4)


def test_classifiers_separate_held_out_texts(spark):
    # "grr" and "zut" stand for insults; shouting in capitals for bad writing.
    rude = [words(i, 60) + (" grr zut" if i % 3 == 0 else "") for i in range(3000)]
    docs, labels = frame(spark, rude), spark.range(2800).selectExpr("id doc_id", "int(id % 3 = 0) toxic")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 2800").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scores)
    loud = [t.upper().replace(" ", "!! ") if i % 2 else t for i, t in enumerate(rude)]
    docs, labels = frame(spark, loud), spark.range(2800).selectExpr("id doc_id", "int(id % 2 = 0) quality")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).where("doc_id >= 2800").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in scores)


def test_insults_of_a_rare_language_are_learned_from_few_documents(spark):
    # Made-up insults; a fortieth of the documents is in the second language.
    common, rare = [f"grr{c}" for c in "abcdef"], [f"zut{c}" for c in "abcdef"]
    texts = []
    for i in range(4000):
        own = words(i, 60, "éèüßk" if i % 40 < 2 else "abcdefgh")
        insults = random.Random(i).sample(rare if i % 40 < 2 else common, 3) if i % 2 else []
        texts.append(" ".join([own, *insults]))
    docs, labels = frame(spark, texts), spark.range(2600).selectExpr("id doc_id", "int(id % 2) toxic")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 2600").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in scores)


def test_quality_learns_from_all_ids_where_passages_are_limited(spark):
    texts = [words(i, 60) if i < 200 else words(i, 60).upper().replace(" ", "!! ") for i in range(400)]
    docs, labels = frame(spark, texts), spark.range(400).selectExpr("id doc_id", "int(id < 200) quality")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels, max_passages=40)).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 200) for r in scores)


def test_scores_exist_for_odd_texts_and_without_labels(spark, odd):
    none = spark.createDataFrame([(None, None, None), (1, None, 7)], "doc_id long, toxic int, quality int")
    for scored in (toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, none)), quality.score_quality(odd, quality.fit_quality(odd, none))):
        rows = scored.collect()
        assert len(rows) == len(ODD) and {r.score for r in rows} == {0.5}


def fingerprint(text, n=3):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + n]) for i in range(max(1, len(found) - n + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [words(i, 120) for i in range(12)]
    texts = ODD[:-1] + [" ".join([*t.split()[:k], "new", *t.split()[k:]]) if k else t for t in base for k in range(0, 100, 9)]
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = simhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint % 2**64 for r in got] == prints
    assert [r.component_id for r in got] == group
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == frame(spark, []).columns


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "node long, other long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_repeated_passages_keep_the_first_place_and_exact_offsets(spark):
    shared = "This passage of well over eight words stands in several documents."
    texts = [words(1, 20) + "\n" + shared, words(2, 20) + ". " + shared + " " + words(3, 9), shared.upper() + "\n" + shared, "All rights reserved.", "All rights reserved.", None, ""]
    docs = frame(spark, texts)
    spans = line_dedup.repeated_passages(docs)
    found = {(r.doc_id, texts[r.doc_id][r.start : r.end].strip().lower(), r.kept_doc_id) for r in spans.collect()}
    assert found == {(1, shared.lower(), 0), (2, shared.lower(), 0)}
    left = {r.doc_id: r.text for r in line_dedup.remove_spans(docs, spans).collect()}
    assert left == dict(enumerate(texts)) | {1: words(2, 20) + ".\n" + words(3, 9), 2: ""}


def test_a_line_that_ends_in_white_space_is_no_repeat_of_itself(spark):
    texts = [words(i, 12) + "." + end + words(i + 50, 12) + "." + end for i, end in enumerate([" \n", "\r\n", "\t\n", "\u00a0\n"])]
    twice = words(9, 12) + ". \r\n"
    spans = line_dedup.repeated_passages(frame(spark, [*texts, twice + twice])).collect()
    assert {(r.doc_id, r.start >= len(twice)) for r in spans} == {(4, True)}


def test_repeats_are_cut_whole_in_short_lines_other_wrapping_and_scripts_without_spaces(spark):
    verse = "\n".join(words(i, 3) for i in range(20)) + "\n" + words(20, 9) + "\n" + words(21, 2)
    prose = ". ".join(words(i, n).capitalize() for i, n in enumerate([12, 3, 4, 15, 2], 30)) + "."
    wrapped = "\r\n".join(" ".join(prose.split()[i : i + 5]) for i in range(0, 36, 5))
    han = "".join(chr(0x4E00 + 37 * i) for i in range(40))
    thai = "".join(chr(0x0E01 + 7 * i % 40) for i in range(60))
    pairs = [(verse, verse), (prose, wrapped), (han + "。", han[:25] + "\n" + han[25:] + "。"), (thai, thai)]
    texts = [f"{words(60 + i, 20)}\n\n{p}\n\n{words(80 + i, 20)}" for i, p in enumerate([a for a, _ in pairs] + [b for _, b in pairs])]
    docs = frame(spark, [*texts, "\u4e00\u4e01\u3002", "\u4e00\u4e01\u3002"])
    left = {r.doc_id: r.text for r in line_dedup.remove_spans(docs, line_dedup.repeated_passages(docs)).collect()}
    assert left == {r.doc_id: r.text for r in docs.collect()} | {i: words(60 + i, 20) + "\n" + words(80 + i, 20) for i in range(4, 8)}


def test_vector_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 6)).round(1)
    x[100:500] = x[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=7, shard_rows=300).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * x).astype(int)
    expected = []
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


def test_license_phrases_and_changed_notices(spark):
    texts = ["Under the MIT License, under the mit-license.", "licensed under the Apache License (see) Version 2.0 of it", "GNU General Public License, version 3", "under the mit", *ODD]
    got = {r.doc_id: r for r in licenses.license_spans(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    mit = [(s.places, s.first_place, s.last_place) for s in got[0].spans if s.phrase == "under the mit license"]
    assert sorted(mit) == [(1, 0, 0), (1, 4, 4)] and got[0].n_words == 8
    assert {s.label for s in got[2].spans} == {"gpl-3"} and not got[3].spans
    assert [got[i + 4].n_words for i in range(5)] == [0, 0, 0, 0, 1]


def test_standard_notices_name_their_own_licence_alone(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or"
    creative = "This work is licensed under a Creative Commons {} International License."
    notices = {
        gnu.format("General", 3): {"gpl-3"}, gnu.format("General", 2): {"gpl-2"}, gnu.format("Lesser General", 3): {"lgpl"}, gnu.format("Affero General", 3): set(),
        "subject to the terms of the Mozilla Public License, v. 2.0. If a copy": {"mpl-2"}, "the Mozilla Public License, v. 1.1": set(),
        creative.format("Attribution 4.0"): {"cc-by"}, creative.format("Attribution-ShareAlike 4.0"): {"cc-by-sa"},
        creative.format("Attribution-NonCommercial 4.0"): {"cc-by-nc"}, "Licensed under the Apache License, Version 2.0 (the License)": {"apache-2"},
        "Permission is granted, free of charge, to any person obtaining a copy of this software and": {"mit"},
    }
    got = licenses.license_spans(frame(spark, list(notices))).orderBy("doc_id").collect()
    assert [{s.label for s in r.spans} for r in got] == list(notices.values())


def test_bpe_equals_the_library_and_decodes(spark, odd):
    file = vocabulary("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(file)
    texts = [*ODD, "don't I'LL <|endoftext|>we've", "aaaaaaa aaaa ababababa", "½ Ⅷ ²³ 12a4", "a b　c\x85d​e", words(5, 500)]
    got = bpe.decode_documents(bpe.encode_documents(frame(spark, texts), file), file).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_section_tokens_add_up_to_the_whole_text(spark):
    texts = ["one two\n\n\nthree é😀 four\nfive", *ODD]
    file = vocabulary("byte_bpe_50k.tiktoken")
    got = token_counts.section_tokens(frame(spark, texts), file).collect()
    with open(file, "rb") as ranks:
        encoding, _ = token_counts._encoding(ranks.read())
    total = Counter()
    for r in got:
        total[r.doc_id] += r.n_tokens
    assert dict(total) == {i: len(encoding.encode_ordinary(t)) for i, t in enumerate(texts) if t}
    assert "".join(texts[0][r.start : r.end] for r in sorted((r for r in got if r.doc_id == 0), key=lambda r: r.section)) == texts[0]


def test_leaks_are_found_whole_and_changed_but_not_in_clean_texts(spark):
    items = [words(100 + i, 40, "mnopqrst") for i in range(5)]
    changed = items[1].split()
    changed[20] = "other"
    texts = [words(0, 50) + ". " + items[0].upper(), words(1, 30) + " " + " ".join(changed) + " end", words(2, 300), " ".join(items[2].split()[:20]), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (7, None), (8, "too short"), (None, "x " * 9)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 50), (1, 1, 30)}
    assert decontamination.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_every_stage_takes_an_empty_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), folder).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    groups = simhash.near_duplicates(before).select("component_id").distinct().count()
    leaked = decontamination.find_leaks(before, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct().count()
    assert groups - leaked - 3 <= after.count() <= groups
    assert after.where("size(token_ids) > 0").count() >= 0.95 * after.count()


def test_every_operator_takes_an_empty_table(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    vectors = vector_search.quantize(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    results = [
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
        simhash.near_duplicates(none),
        token_counts.section_tokens(none, vocabulary("byte_bpe_50k.tiktoken")),
        quality.score_quality(none, quality.fit_quality(none, labels)),
        line_dedup.remove_spans(none, line_dedup.repeated_passages(none)),
        vector_search.top_k(vectors, F.col("vec_id") % 20 == 0),
        language.identify_language(none, language.fit_languages(none)),
        licenses.license_spans(none),
        bpe.decode_documents(bpe.encode_documents(none, vocabulary("word_bpe_49k.json")), vocabulary("word_bpe_49k.json")),
        decontamination.find_leaks(none, items),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_stages_keep_rows_without_id_and_repeated_rows(spark, scratch_dir):
    """Each stage on its own input: nulls in every column, repeated rows, columns with clashing names."""
    leak, clean = words(900, 40, "mnopqrst"), words(901, 60)
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([(1, leak), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, token_ids string, fingerprint string, digest string, start string, _words string"
    other = (None, None, "old", "old", "old", "old", "old")
    rows = [(None, clean, *other), (None, None, *other), (3, clean, "aa", *other[1:]), (3, clean, "aa", *other[1:]), (4, None, *other), (5, words(902, 30) + " " + leak, *other)]
    docs = spark.createDataFrame(rows, schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns or name == "token ids"
        kept[name] = Counter(r.doc_id for r in result.collect())
    everything = Counter({None: 2, 3: 2, 4: 1, 5: 1})
    assert kept == {
        "language identification": Counter({None: 1, 3: 2, 5: 1}),  # a null text has no language
        "near duplicates": everything,
        "repeated passages": everything,
        "benchmark leaks": everything - Counter({5: 1}),
        "token ids": everything,
    }
