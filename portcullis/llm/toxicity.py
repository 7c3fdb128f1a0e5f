"""Toxicity of whole texts from two Kneser-Ney models, one per class.

The expressions of a text are its words.  Scripts that put no spaces between
words have an expression at each character: all that follows in the same run.

As in Kneser-Ney smoothing, an expression counts by the number of different
words it follows, not by how often it occurs, so a text that was copied many
times counts once.  Each class takes a discount off its counts, which follows
from how many expressions it has seen once, twice and more often.  What is
taken off is given back in proportion to the texts of the whole corpus that
hold an expression.  An expression that the labelled texts hold too rarely is
judged by its stem instead, its first bytes, for which the same is done; a stem
as rare speaks for neither class.  So a common word speaks for itself, and a
rare inflection or spelling counts as its relatives do.

Each likelihood is of a single expression, so the length of a text does not
shift it.  A text is as toxic as the expression in which the toxic model is
furthest ahead: one insult in a long text counts as it does in a short one.  A
logistic curve fitted to the same labelled texts turns the lead into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.llm.tally import count_places
from portcullis.llm.words import FOLDED, Piece, _power_tables, mix, pieces

#: Bytes in a stem: four letters, or two characters of a script without spaces.
STEM, UNSPACED_STEM = 4, 6
#: First byte of UTF-8 characters from U+3000 on, where scripts without spaces begin.
UNSPACED = 0xE3
#: Contexts in labelled texts from which on an expression is judged by itself.
KNOWN = 10
LOWEST, HIGHEST, STEP = -16., 16., 0.05


class ToxicityModel(NamedTuple):
    leads: np.ndarray   # log ratio of the toxic to the ordinary likelihood for each place of a stem and of a whole expression
    slope: float
    offset: float


class Expressions(NamedTuple):
    """The expressions of a piece, in order."""

    stems: np.ndarray    # a place per expression
    wholes: np.ndarray
    before: np.ndarray   # hash of the word before, 0 at the start of a text; within a run, of the character before
    bounds: np.ndarray   # expressions of row first + r: bounds[r] to bounds[r + 1]

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def expressions(piece: Piece, bits: int) -> Expressions:
    """Find the expressions of a piece and their places in tables of ``2 ** bits``."""
    inner = np.flatnonzero((piece.data >= UNSPACED) & (piece.data < 0xF8))
    starts = np.union1d(piece.starts, inner) if len(inner) else piece.starts
    word = np.searchsorted(piece.starts, starts, "right") - 1
    ends = piece.ends[word]
    power, undone = _power_tables(len(piece.data) + 1)
    sums = np.zeros(len(piece.data) + 1, np.uint64)
    np.cumsum(FOLDED[piece.data] * power[:len(piece.data)], out=sums[1:])

    def places(stops: np.ndarray, salt: int) -> np.ndarray:
        return (mix((sums[stops] - sums[starts]) * undone[starts] + np.uint64(salt)) >> np.uint64(64 - bits)).astype(np.int64)

    before = np.concatenate([np.zeros(1, np.uint64), piece.words])[:-1]
    before[piece.bounds[:-1][np.diff(piece.bounds) > 0]] = 0
    before = np.where(starts > piece.starts[word], (sums[starts] - sums[np.maximum(starts - 3, 0)]) * undone[np.maximum(starts - 3, 0)], before[word])
    stems = np.minimum(ends, starts + np.where(piece.data[starts] >= UNSPACED, UNSPACED_STEM, STEM))
    return Expressions(places(stems, 1), places(ends, 2), before, np.searchsorted(word, piece.bounds))


def _leads(texts: pa.Array, leads: np.ndarray) -> np.ndarray:
    """Each text's largest lead of the toxic model in an expression; 0 for a text without words."""
    out = np.zeros(len(texts))
    bits = leads.shape[-1].bit_length() - 1
    for piece in pieces(texts):
        if len(piece.words):
            found = expressions(piece, bits)
            own = leads[1][found.wholes]
            lead = np.where(np.isnan(own), leads[0][found.stems], own)
            full = np.flatnonzero(np.diff(found.bounds))
            out[piece.first + full] = np.maximum.reduceat(lead, found.bounds[full])
    return out


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    seen = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].astype(float)
    share = seen[0] / max(seen[0] + 2 * seen[1], 1)
    return np.array([0.] + [min(max(k - (k + 1) * share * seen[k] / max(seen[k - 1], 1), 0.1), k) for k in (1, 2, 3)])


def class_leads(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The model's leads from both classes' counts [stem or whole, class, place] and the corpus's [stem or whole, place]."""
    totals = counts.sum(-1, keepdims=True)
    off = np.stack([[discounts(c)[np.minimum(c, 3)] for c in level] for level in counts])
    gaps = (off.sum(-1, keepdims=True) / totals).max(1, keepdims=True)  # the same in both classes: what neither knows favours neither
    shared = (shared + 1e-3) / (shared + 1e-3).sum(-1, keepdims=True)
    ordinary, toxic = np.moveaxis(np.log((counts - off) / totals + gaps * shared[:, None]), 1, 0)
    leads = (toxic - ordinary).astype(np.float32)
    rare = counts.sum(1) < KNOWN
    leads[0][rare[0]], leads[1][rare[1]] = 0, np.nan
    return leads


def fit_toxicity(labelled: DataFrame, corpus: DataFrame | None = None, text: str = "text", label: str = "toxic", bits: int = 20) -> ToxicityModel:
    """Fit both models and the curve on all rows whose ``label`` is 0 or 1.

    The shared counts come from all texts of ``corpus``, labelled or not; without
    it, from the labelled ones.  Null and empty texts add nothing.  Where one class
    has no words, every text gets the same score.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, seen = batch["label"].to_numpy().astype(np.uint64), []
            for piece in pieces(batch["text"]):
                found = expressions(piece, bits)
                toxic = labels[piece.first:piece.last][found.rows()]
                for level, places in enumerate((found.stems, found.wholes)):
                    place = (np.uint64(2 * level) + toxic << np.uint64(bits)) + places.astype(np.uint64)
                    seen.append(np.unique(mix(found.before + place) >> np.uint64(bits + 2) << np.uint64(bits + 2) | place))
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(seen)).view(np.int64))], ["seen"])

    def place_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch["seen"].to_numpy() & (4 << bits) - 1

    def texts_with(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch["text"]):
            found = expressions(piece, bits)
            for level, places in enumerate((found.stems, found.wholes)):
                yield (level << bits) + (np.unique(found.rows() << bits | places) & (1 << bits) - 1)

    counts = count_places(rows.mapInArrow(contexts, "seen long").distinct(), place_of, 4 << bits).reshape(2, 2, -1)
    heard = counts[0].any(-1)
    if not heard.all():
        return ToxicityModel(np.zeros((2, 1 << bits), np.float32), 0., -4. if heard[0] else 0.)
    everything = rows if corpus is None else corpus.select(F.col(text).cast("string").alias("text"))
    shared = count_places(everything.select("text"), texts_with, 2 << bits).reshape(2, -1)
    leads = spark.sparkContext.broadcast(class_leads(counts, shared))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.round(np.clip(_leads(batch["text"], leads.value), LOWEST, HIGHEST) / STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch["label"]], ["slot", "label"])

    bins = rows.mapInArrow(binned, "slot int, label int").groupBy("slot", "label").count().toPandas()
    slope, offset = _fit_curve(bins["slot"].to_numpy() * STEP, bins["label"].to_numpy(), bins["count"].to_numpy().astype(float))
    return ToxicityModel(leads.value, slope, offset)


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, both classes weighing the same."""
    weight = weight / np.where(y == 1, weight[y == 1].sum(), weight[y == 0].sum())
    design, beta = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-beta @ design))
        slope = design @ (weight * (p - y)) + penalty * beta * [1, 0]
        step = np.linalg.solve((design * (weight * p * (1 - p))) @ design.T + np.diag([penalty, 1e-9]), slope)
        beta = beta - step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for toxic texts; it replaces a column of that name.

    Nothing but the text is read.  A null, empty or blank text has no word that
    speaks for either class and scores as neutral evidence does; equal texts
    score the same.  Very long texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        leads, slope, offset = shared.value
        return pa.array(1 / (1 + np.exp(-(slope * _leads(texts, leads) + offset))))

    return docs.withColumn("score", score(F.col(text).cast("string")))
