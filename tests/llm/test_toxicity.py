"""Toxicity scores: whole words, scripts without spaces, and likelihoods against a plain version."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from portcullis.llm import toxicity
from portcullis.llm.words import pieces


def labelled(spark, toxic: str, ordinary: str, gap: str = " "):
    """Invented texts: every fourth holds ``toxic`` and is labelled so, the others may hold ``ordinary``."""
    rows = []
    for k in range(400):
        draw = random.Random(k)
        words = ["".join(chr(0x4e00 + draw.randrange(300)) for _ in range(2)) if not gap else f"w{draw.randrange(3000)}" for _ in range(40)]
        words[k % 40] = toxic if k % 4 == 0 else ordinary
        rows.append((k, gap.join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id int, text string, toxic int")


@pytest.mark.parametrize(("toxic", "ordinary", "gap"), [("worthless", "worth", " "), ("Scheiße", "Scheibe", " "), ("白痴", "白天", "")])
def test_words_that_start_alike_score_differently(spark, toxic, ordinary, gap):
    docs = labelled(spark, toxic, ordinary, gap)
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"), docs)
    held = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in held]) > 0.97


def test_leads_match_a_plain_version():
    draw = np.random.default_rng(3)
    counts, shared = draw.integers(0, 9, (2, 2, 64)), draw.integers(1, 40, (2, 64))
    leads = toxicity.class_leads(counts, shared)
    for level in (0, 1):
        off = []
        for values in counts[level]:
            n = [sum(v == k for v in values) for k in range(5)]
            y = n[1] / (n[1] + 2 * n[2])
            by_count = [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k) for k in (1, 2, 3)]
            off.append([by_count[min(v, 3)] for v in values])
        gap = max(sum(o) / sum(values) for o, values in zip(off, counts[level]))
        for place in range(64):
            ordinary, toxic = ((counts[level][c][place] - off[c][place]) / sum(counts[level][c]) + gap * shared[level][place] / sum(shared[level])
                               for c in (0, 1))
            if sum(counts[level][:, place]) < toxicity.KNOWN:
                assert np.isnan(leads[1][place]) if level else leads[0][place] == 0
            else:
                assert leads[level][place] == pytest.approx(np.log(toxic / ordinary), abs=0.01)


def test_expressions_of_odd_texts():
    texts = pa.array([None, "", " \n", "one two", "白痴 x", "a" * 100_000])
    counted = [int(n) for piece in pieces(texts) for n in np.diff(toxicity.expressions(piece, 20).bounds)]
    assert counted == [0, 0, 0, 2, 3, 1]


def test_one_class_only_and_no_rows(spark):
    docs = labelled(spark, "nasty", "nice")
    for known in (docs.limit(0), docs.where("toxic = 0"), docs.where("toxic = 1")):
        scores = {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(known)).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() < 0.7
