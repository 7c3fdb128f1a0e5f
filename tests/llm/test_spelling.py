"""Spelling variants against plain Python; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from portcullis.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    form, around = {}, {}
    for word, n in counts.items():
        around[word] = [w for w in counts if near(word, w)]
        best = min(around[word], key=lambda w: (-counts[w], w), default=None)
        if best is not None and counts[best] >= times * n:
            form[word] = best

    def last(word):
        return last(form[word]) if word in form else word

    return {w: (form.get(w), last(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


def vocabulary(seed: int, letters: str, lengths: range, size: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choice(letters) for _ in range(draw.choice(lengths))) for _ in range(size)}
    for word in sorted(words)[::3]:
        k = draw.randrange(len(word))
        words |= {word[:k] + word[k + 1:], word[:k] + draw.choice(letters) + word[k:], word[:k] + draw.choice(letters) + word[k + 1:]}
    return {word: draw.choice([2, 3, 25, 300, 4000]) for word in sorted(words) if word}


@pytest.mark.parametrize("letters,lengths,group_words", [("ab", range(4, 9), 20_000), ("ab", range(4, 9), 3), ("aéz\U0001F600", range(1, 6), 5),
                                                         ("abcdefgh", range(7, 12), 20_000)])
def test_variants_match_all_pairs(spark, letters, lengths, group_words):
    counts = vocabulary(len(letters), letters, lengths, 300)
    counts["a" * 3000] = 2
    counts["a" * 1500 + "b" + "a" * 1500] = 50
    table = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(table, group_words=group_words).collect()}
    assert got == expected(counts)


def test_each_pair_is_found_once(spark):
    counts = vocabulary(9, "ab", range(4, 9), 200)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = Counter(frozenset((r.word, r.near)) for r in spelling.near_pairs(table, 4).collect())
    assert set(found.values()) == {1}
    assert set(found) == {frozenset((a, b)) for a in counts for b in counts if near(a, b)}


def test_words_of_texts(spark):
    rows = [(1, "Example EXAMPLE, short ÉCOLES-Écoles naïveté 1example2", "x"), (1, None, "x"), (None, "", "x"), (2, "x" * 200_000, "x")]
    words = spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert words.columns == ["doc_id", "word"]
    got = Counter(r.word for r in words.collect())
    assert got == {"example": 3, "naïveté": 1, "x" * 200_000: 1}
    assert {tuple(r) for r in spelling.count_words(words).collect()} == {("example", 3)}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
