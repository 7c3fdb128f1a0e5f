"""Group the spelling variants of a vocabulary: words that one edit turns into each other.

The words of one group are sorted, and each of them is compared with the list
by dynamic programming.  Only the three cells of the edit matrix next to its diagonal
matter for one edit, and all words of a range that share a prefix share the
matrix rows of that prefix: ranges are found from the longest common prefixes of
neighbours, a row is computed once for each, and a range is left as soon as
its row exceeds one edit.

Words meet in groups because an edit leaves one half of a word alone: each word is sent
to those that share its first or its last half.  A group that is still too
large is split again by the halves of what its words do not share.  Where two
words share both halves they are compared in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.llm.url_rules import small_letters
from portcullis.operators.iterate import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
GROUP_WORDS = 20_000
_PLACE = ["m", "front", "back", "before", "shared"]
_PAIRS = "word string, n long, near string, near_n long"


def text_words(docs: DataFrame, text: str = "text", shortest: int = 7, letters: str = LETTERS) -> DataFrame:
    """``docs`` without the text, once for each run of at least ``shortest`` letters, which is in ``word``.

    A-Z become small letters.  A text that is null, or has no such run, gives no row.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{letters}{{{shortest},}}"), F.lit(0))
    return docs.select(*[name for name in docs.columns if name not in (text, "word")], F.explode(runs).alias("word")).withColumn(
        "word", small_letters(F.col("word")))


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` for words of ``shortest`` code points or more that occur at least ``least`` times."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _halves(rows: DataFrame) -> DataFrame:
    """Each row in the group that shares the first half of what is still free, and in that of the last half.

    ``front`` and ``back`` code points are shared already, of ``m`` in the shorter word of
    a pair.  Pairs that agree in their first ``before`` code points belong to another group.
    """
    half = F.expr("(m - front - back) div 2").cast("int")
    first = F.struct((F.col("front") + half).alias("front"), F.col("back"), F.col("before"))
    last = F.struct(F.col("front"), (F.col("m") - F.col("front") - half).alias("back"), F.least("before", F.col("front") + half).alias("before"))
    split = rows.withColumn("_to", F.explode(F.array(first, last))).select("word", "n", "m", "_to.*")
    shared = F.concat(F.substring("word", F.lit(1), F.col("front")), F.substring("word", F.length("word") - F.col("back") + 1, F.col("back")))
    return split.withColumn("shared", shared)


def near_pairs(counts: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced code point, each once.

    ``counts`` has distinct words in ``word`` and ``n``.  A group of more than ``group_words`` is
    split until its words differ in a single place, where the alphabet bounds it.
    """
    shortest = counts.agg(F.min(F.length("word"))).first()[0] or 0
    length = F.length("word")
    both = counts.where("word <> ''").select("word", "n", F.explode(F.array(length, length - 1)).alias("m")).where(F.col("m") >= max(shortest, 1))
    rows = _halves(both.withColumns({"front": F.lit(0), "back": F.lit(0), "before": F.lit(2**31 - 1)}))
    while True:
        crowded = materialize(rows.where("m - front - back > 1").groupBy(*_PLACE).count().where(F.col("count") > group_words).drop("count"), "crowded")
        if crowded.isEmpty():
            break
        rows = materialize(_halves(rows.join(crowded, _PLACE, "left_semi")).unionByName(rows.join(crowded, _PLACE, "left_anti")), "word_groups")
    return rows.repartition(*_PLACE).sortWithinPartitions(*_PLACE, "word").mapInArrow(_compare_groups, _PAIRS)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; a group may continue in the next batch."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        starts = _group_starts(rows)
        last = int(starts[-1]) if len(starts) else 0
        yield from _compare(rows.slice(0, last), starts)
        kept = rows.slice(last)
    if kept is not None:
        yield from _compare(kept, np.zeros(1, np.int64))


def _group_starts(rows: pa.Table) -> np.ndarray:
    new = np.ones(rows.num_rows, bool)
    if rows.num_rows > 1:
        same = np.ones(rows.num_rows - 1, bool)
        for name in _PLACE:
            column = rows[name].combine_chunks()
            same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        new[1:] = ~same
    return np.flatnonzero(new)


def _compare(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    if rows.num_rows < 2:
        return
    starts = starts[starts < rows.num_rows]
    ends = np.append(starts[1:], rows.num_rows)
    group_end = np.repeat(ends, ends - starts)
    words, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
    m, front, before = (rows[name].to_numpy() for name in ("m", "front", "before"))
    size = np.asarray(pc.utf8_length(words), np.int64)
    for a, b, agree in one_edit_pairs(words.to_pylist(), size, group_end, front):
        ours = (np.minimum(size[a], size[b]) == m[a]) & (agree < before[a])
        a, b = pa.array(a[ours]), pa.array(b[ours])
        yield pa.RecordBatch.from_arrays([words.take(a), n.take(a), words.take(b), n.take(b)], ["word", "n", "near", "near_n"])


def one_edit_pairs(words: list[str], size: np.ndarray, group_end: np.ndarray, front: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of places, the first before the second, whose words are one edit apart, and how many code points they agree in at first.

    Words are distinct and sorted in each group, which ends at ``group_end``, and
    its words agree in their first ``front`` code points.

    A range of the list that agrees with itself in ``depth`` code points is compared with a word
    through the cells ``under``, ``on`` and ``over`` of the edit matrix: the edits between these code points and
    the word's first ``depth - 1``, ``depth`` and ``depth + 1``.
    """
    letters = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    offset = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    common = _common_prefixes(letters, offset, group_end)
    place = np.arange(len(words))
    waiting = place[(place + 1 < group_end)]
    first = np.zeros(0, np.int64)
    word, low, high, agree = first, first, first, first
    under, on, over = (np.zeros(0, np.int8) for _ in range(3))
    depth = int(front[waiting].min()) if len(waiting) else 0
    while len(word) or len(waiting):
        new = waiting[front[waiting] == depth]
        waiting = waiting[front[waiting] != depth]
        if len(new):
            word, low, high = np.append(word, new), np.append(low, new + 1), np.append(high, group_end[new])
            agree = np.append(agree, np.full(len(new), -1))
            one, none = np.ones(len(new), np.int8), np.zeros(len(new), np.int8)
            under, on, over = np.append(under, one), np.append(on, none), np.append(over, one)

        ended = size[low] == depth  # only the first word of a range can end here
        cell = size[word] - depth
        edits = np.where(cell == 0, on, np.where(cell == 1, over, np.where(cell == -1, under, 2)))
        hit = ended & (edits == 1)
        if hit.any():
            yield word[hit], low[hit], np.where(agree[hit] < 0, depth, agree[hit])
        low = low + ended
        open_ = low < high

        cuts = np.flatnonzero(common <= depth)
        start, stop = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high, "left")
        parts = np.where(open_, 1 + stop - start, 0)
        of = np.repeat(np.arange(len(word)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        cuts = np.append(cuts, 0)  # keeps the unused side of the choices below in range
        begin = np.where(nth == 0, low[of], cuts[start[of] + nth - 1])
        end = np.where(nth == parts[of] - 1, high[of], cuts[np.minimum(start[of] + nth, len(cuts) - 1)])

        letter, own, length = letters[offset[begin] + depth], offset[word[of]], size[word[of]]

        def differs(k: int) -> np.ndarray:
            return (letters[own + np.clip(k, 0, length)] != letter).astype(np.int8)

        left = np.minimum(under[of] + differs(depth - 1), on[of] + 1)
        here = np.minimum(np.minimum(on[of] + differs(depth), over[of] + 1), left + 1)
        right = np.minimum(over[of] + differs(depth + 1), here + 1)
        left, here, right = np.where(depth <= length, left, 2), np.where(depth + 1 <= length, here, 2), np.where(depth + 2 <= length, right, 2)
        agree = np.where((agree[of] < 0) & (differs(depth) > 0), depth, agree[of])
        alive = np.minimum(np.minimum(left, here), right) <= 1
        word, low, high, agree = word[of][alive], begin[alive], end[alive], agree[alive]
        under, on, over = (np.minimum(cells, 2)[alive].astype(np.int8) for cells in (left, here, right))
        depth = depth + 1 if len(word) or not len(waiting) else int(front[waiting].min())


def _common_prefixes(letters: np.ndarray, offset: np.ndarray, group_end: np.ndarray) -> np.ndarray:
    """In how many code points each word agrees with the one before it; -1 at the start of a group."""
    common = np.full(len(offset), -1)
    left = np.flatnonzero(group_end[1:] == group_end[:-1]) + 1
    depth = 0
    while len(left):
        same = letters[offset[left] + depth] == letters[offset[left - 1] + depth]
        common[left[~same]] = depth
        left, depth = left[same], depth + 1
    return common


def group_variants(counts: DataFrame, times: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """The usual form of each word, and how many words are near it.

    ``counts`` has distinct words in ``word`` and their occurrences in ``n``; rows with a null
    word are dropped.  Near are words one edit apart.  ``form`` is the near word with the most occurrences, of
    several the first in code-point order, if it has at least ``times`` as many as the word; ``root`` is reached from a
    word by following forms to the last.  Without a form, ``form`` and ``form_n`` are null and
    ``root`` is the word itself.  An empty table gives an empty one.
    """
    counts = materialize(counts.where("word is not null").select("word", "n"), "word_counts")
    pairs = materialize(near_pairs(counts, group_words), "near_words")
    sides = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    forms = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = _last(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until the root leads nowhere; each round doubles the steps taken.

    A form is more frequent than its word, so there are no circles, and ways are short.
    """
    while True:
        steps = materialize(steps, "word_roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
