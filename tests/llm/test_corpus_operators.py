"""Corpus operators against plain Python on small tables; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portcullis.llm import bpe, hamming, importance, licenses, mixing, ngram_join, quality_rules, sharding, toxicity, warc
from portcullis.llm.queries import vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, n_words string, score string"


def sentence(seed: int, words: int, stem: str = "w") -> list[str]:
    draw = random.Random(seed)
    return [f"{stem}{draw.randrange(3000)}" for _ in range(words)]


def corpus() -> list[tuple]:
    base = sentence(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:60], "new", *base[61:]]), " ".join([*base[:30], *sentence(2, 90)])]
    texts += [" ".join([*base[:k], "edit", *base[k + 1:]]) for k in range(5, 115, 5)]
    texts += [None, "", " \t\n", "one two", "One  TWO", "a b c d e", "x " * 400, "été 　 naïve <|endoftext|> 'll 12345  \n\n don't՘▁"]
    texts += [" ".join(sentence(k, 80)) for k in range(10, 20)] + ["line one\nline one\n\nline two\nline one", "a" * 5000]
    return [(k, text, "xx", "clash", "clash") for k, text in enumerate(texts)] + [(0, texts[0], "xx", "clash", "clash"), (None, texts[0], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = corpus()
    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    least = defaultdict(lambda: float("inf"))
    for r, row in zip(root, rows):
        least[r] = min(least[r], float("inf") if row[0] is None else row[0])
    want = Counter((row[0], len(s), least[r] if s else row[0]) for row, s, r in zip(rows, sets, root))
    assert Counter(map(tuple, ngram_join.near_duplicates(docs).collect())) == want
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_near_duplicates_around_the_bound(spark):
    """Texts that share a passage of 20 to 95 percent, some just similar enough and some not quite."""
    passage = sentence(3, 100)
    rows = [(k, " ".join([*sentence(100 + k, 3 * k % 80), *passage[k % 7:], *sentence(200 + k, k % 11)]), "xx", None, None) for k in range(60)]
    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert 1 < len(set(root)) < len(rows)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_sketches_keep_all_similar_sets(spark):
    """Sets of many sizes, so that some sketches are folded, against others that keep a part of their members."""
    random_state, rows, similar = np.random.default_rng(5), [], []
    for size in [1, 2, 7, 200, 255, 256, 257, 300, 1000, 1030, 5000] * 4:
        one = random_state.integers(0, 2**64, size, np.uint64)
        for kept in (0, 0.6, 0.75, 0.8, 0.9, 1):
            other = np.concatenate([one[:round(kept * size)], random_state.integers(0, 2**64, random_state.integers(0, 3), np.uint64)])
            both = len(np.intersect1d(one, other))
            similar.append(100 * both >= 75 * (len(one) + len(other) - both))
            rows.append((len(rows), ngram_join.sketch(one).tolist(), ngram_join.sketch(other).tolist(), len(one), len(other)))
    pairs = spark.createDataFrame(rows, "pair long, sketch_a array<long>, sketch_b array<long>, n_shingles_a long, n_shingles_b long")
    allowed = {r.pair for r in pairs.where(ngram_join._sketches_allow(75)).collect()}
    assert {k for k, alike in enumerate(similar) if alike} <= allowed
    assert not allowed & {k for k in range(len(rows)) if k % 6 == 1 and rows[k][3] >= 200}


def test_quality_ledger_counts(docs, nothing):
    found = {r.doc_id: r for r in quality_rules.ledger(docs).collect() if r.doc_id}
    for doc_id, text, *_ in corpus()[1:-2]:
        words, row = WORD.findall(text or ""), found[doc_id]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert bool(row.failures & 1) == (len(words) < 50)
    assert quality_rules.ledger(nothing).count() == 0
    assert quality_rules.apply_policy(docs).columns == docs.columns


def test_ablation_follows_from_the_bits(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    found = {r.rule: (r.failed, r.failed_alone, r.kept_without) for r in quality_rules.ablation(rows).collect()}
    assert found["few_words"] == (3, 2, 3)
    assert found["repeated_words"] == (1, 0, 1)
    assert found["many_symbols"] == (1, 1, 2)


def test_tokens_match_the_tokenizers_library(docs, nothing):
    definition = vocabulary()
    library = Tokenizer.from_str(definition)
    found = docs.select("text", bpe.encode_text(F.col("text"), definition).alias("ids")).withColumn("back", bpe.decode_ids(F.col("ids"), definition))
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")
    assert nothing.select(bpe.encode_text(F.col("text"), definition)).count() == 0


def test_archives_come_back_whole(spark):
    big = "<p>Zwölf</p>" * 200
    rows = [(1, "http://a/ü", big), (2, "http://b", big), (3, None, big), (3, None, big), (4, "http://c\r\nX: y", "small"), (5, "http://d", "small"), (6, "http://e", None), (None, "http://f", big)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")
    archives = warc.write_archives(pages, tempfile.mkdtemp(prefix="portcullis-warc-") + "/archives", archive_bytes=3000)
    found = Counter((r.page_id, r.record_type, r.refers_to, r.payload_digest, bytes(r.payload) if r.payload is not None else None) for r in warc.read_archives(archives).collect())
    want = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == big and page_id != 3
        want[page_id, "revisit" if revisit else "response", 3 if revisit else None, hashlib.sha1(payload).hexdigest(), None if revisit else payload] += 1
    assert found == want
    assert warc.read_archives(warc.write_archives(pages.limit(0), tempfile.mkdtemp(prefix="portcullis-warc-") + "/none")).count() == 0


def test_shards_hold_every_row_once(spark):
    folder = tempfile.mkdtemp(prefix="portcullis-shards-") + "/docs"
    spark.range(1000).selectExpr("id % 300 AS doc_id", "'clash' AS slot").repartition(7).write.parquet(folder)
    rows = sharding.shuffle_into_shards(spark.read.parquet(folder), shards=6, stretch_rows=50).collect()
    assert Counter(r.doc_id for r in rows) == Counter(k % 300 for k in range(1000))
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [166, 166, 167, 167, 167, 167]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(spark.read.parquet(folder).limit(0)).count() == 0


def test_dealt_counts_fill_both_margins():
    offsets, sizes = np.array([0, 5, 5, 40, 100]), np.array([30, 30, 40])
    rows = np.array([sharding.dealt_counts(k, offsets, sizes, 3) for k in range(4)])
    assert rows.sum(1).tolist() == [5, 0, 35, 60] and rows.sum(0).tolist() == sizes.tolist()


def test_licenses_by_phrase_and_by_template(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its associated documentation files"
    texts = ["Under the MIT License. cc-by-nc; UNDER THE MIT\nLICENSE", "intro\n" + notice + "\nend", "the mit license", "This is licensed under the GNU General Public License, version 3.", None, "under the mit", "license"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, licenses string")
    found = [r.licenses for r in licenses.find_licenses(docs, licenses.order_templates(docs)).orderBy("doc_id").collect()]
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, sorted(found[0].base_labels)) == (11, 3, 0, 7, ["cc-by-nc", "mit"])
    assert [(b.label, b.first_word) for b in found[1].blocks] == [("mit", 1)]
    assert [b.label for b in found[3].blocks] == ["gpl-3"]
    assert all(found[k].n_base == 0 and not found[k].blocks for k in (2, 4, 5, 6))


def test_license_notices_may_wrap(spark):
    texts = [
        "Copyright\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are\n# met:",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "of this software and associated documentation files",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    found = [r.licenses.blocks for r in licenses.find_licenses(docs, licenses.order_templates(docs)).orderBy("doc_id").collect()]
    assert [[(b.label, b.first_word, b.last_word, b.containment) for b in blocks] for blocks in found] == [
        [("mit", 1, 20, 1.0)], [("bsd", 0, 20, 1.0)], [("mpl-2", 0, 16, 1.0)], [], []]


def test_license_notices_may_differ_in_some_words(spark):
    texts = {
        "Permission is hereby given, free of charge, to any person obtaining a copy of this program and associated documentation files": {"mit"},
        "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met": {"bsd"},
        "Distributed under the Apache License, Version 2.0": {"apache-2"},
        "Released under the GNU General Public License, version 2": {"gpl-2"},
        "This file is subject to the terms of the Mozilla Public License, v. 2.0": {"mpl-2"},
        "Licensed under the Creative Commons Attribution 4.0 International License": {"cc-by"},
        "Licensed under the Eclipse License, Version 2.0": set(),
        "Licensed under the GNU General Public License, version 1": set(),
        "You may not use this room except in compliance with the rules; you may obtain a copy of them at the desk": set(),
        "The person in charge is free to copy any of the files and documentation of this software": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    found = [r.licenses.blocks for r in licenses.find_licenses(docs, licenses.order_templates(docs)).orderBy("doc_id").collect()]
    assert [{b.label for b in blocks} for blocks in found] == list(texts.values())


def test_toxicity_learns_stems_and_leaves_other_texts_alone(spark):
    rows = []
    for k in range(400):
        words = sentence(k, 60)
        if k % 4 == 0:
            words[k % 50] = f"nasty{k % 7}"
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"))
    held = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in held]) > 0.97
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",), ("unheard",)], "text string"), model).collect()
    assert all(0 <= r.score < 0.7 for r in odd)
    toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.limit(0))).count()


def test_resampling_keeps_good_texts(spark, docs):
    rows = [(k, " ".join(sentence(k, 60, "junk" if k % 5 == 0 else "w")), int(k % 5 != 0)) for k in range(600)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, quality int, kept string")
    chosen = importance.resample(frame, frame.where("doc_id < 400").select("doc_id", "quality")).collect()
    assert all(r.kept for r in chosen if r.quality == 1)
    assert np.mean([r.kept for r in chosen if r.quality == 0]) < 0.4
    assert importance.resample(docs, frame.limit(0).select("doc_id", "quality")).where("kept").count() == len(corpus())


def test_kth_largest_with_ties(spark):
    values = [float(random.Random(k).randrange(50)) for k in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 250, 500):
        assert importance.kth_largest(frame, "v", k, few=3) == sorted(values, reverse=True)[k - 1]


def test_mix_reaches_its_targets(spark):
    rows = [(k, " ".join(sentence(k, 50 + k % 30, "b" if k % 4 == 0 else "a")), "b" if k % 4 == 0 else "a") for k in range(400)] + [(500, None, None), (501, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix_documents(docs, docs.select("doc_id"), weights={"a": 0.5, "b": 0.5}, total=20000.0).collect()
    tokens = Counter()
    for row in mixed:
        tokens[row.lang] += row.rate * row.n_tokens
        assert row.rate >= 0 and abs(row.copies - row.rate) < 1
    assert tokens["a"] == pytest.approx(10000, rel=0.02) and tokens["b"] == pytest.approx(10000, rel=0.02)
    assert mixing.mix_documents(docs.limit(0), docs.select("doc_id")).count() == 0


def test_nearest_codes_match_a_full_scan(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(63) for _ in range(5)]
    rows = [(k, centres[k % 5] ^ sum(1 << draw.randrange(63) for _ in range(k % 4))) for k in range(300)] + [(900 + k, centres[0]) for k in range(30)] + [(None, centres[1]), (7, None)]
    frame = spark.createDataFrame(rows, "vec_id long, code long")
    found = defaultdict(list)
    for r in hamming.nearest_codes(frame, frame.where("vec_id % 60 = 0"), k=8).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.neighbour_id))
    assert set(found) == {0, 60, 120, 180, 240, 900}
    for query, near in found.items():
        code = dict(r for r in rows if r[0] is not None)[query]
        assert near == sorted((bin(code ^ c).count("1"), k) for k, c in rows if c is not None and k is not None)[:8]


def test_nearest_codes_of_few_or_no_rows(spark):
    frame = spark.createDataFrame([(1, 0), (2, -1), (3, 0)], "vec_id long, code long")
    found = hamming.nearest_codes(frame, frame.where("vec_id = 1"), k=10).orderBy("rank").collect()
    assert [(r.neighbour_id, r.distance) for r in found] == [(1, 0), (3, 0), (2, 64)]
    assert hamming.nearest_codes(frame.limit(0), frame).count() == 0
    assert hamming.nearest_codes(frame, frame.limit(0)).count() == 0
