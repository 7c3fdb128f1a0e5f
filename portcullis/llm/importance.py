"""Choose documents that read like a target corpus, by importance resampling.

Two bags of hashed word n-grams (single words and pairs) are fitted: one to the
target texts, one to all raw texts.  A document's log weight is the mean log
ratio of the two models over its n-grams; the mean keeps long and short
documents comparable.  Adding Gumbel noise to the log weights and keeping the k
largest sums draws k documents without replacement, each in proportion to its
weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.llm.labelled import LABELLED_ROWS, label_documents
from portcullis.llm.tally import count_places
from portcullis.llm.words import ngrams, pieces
from portcullis.operators.iterate import materialize


class Settings(NamedTuple):
    bits: int = 17          # each model holds 2 ** bits n-gram counts
    prior: float = 0.1      # raw n-grams mixed into each place of the target model
    sharpness: float = 50.  # log weights are multiplied by this before noise is added
    slack: float = 3.       # standard errors by which the kept share may exceed its estimate
    seed: int = 17
    labelled_rows: int = LABELLED_ROWS


def _places(texts: pa.Array, bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from and to, then the place and the row of each n-gram."""
    for piece in pieces(texts):
        pairs, rows = ngrams(piece, 2)
        hashes = np.concatenate([piece.words, pairs])
        yield piece.first, piece.last, (hashes >> np.uint64(64 - bits)).astype(np.int64), np.concatenate([piece.rows(), rows])


def fit_ratio(target: DataFrame, raw: DataFrame, text: str = "text", settings: Settings = Settings()) -> np.ndarray:
    """Log ratio of the target to the raw model at each place; zeros without a target."""

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (found for _, _, found, _ in _places(batch[0], settings.bits))

    wanted, all_ = (count_places(x.select(F.col(text).cast("string")), places, 1 << settings.bits).astype(float) for x in (target, raw))
    if not wanted.sum() or not all_.sum():
        return np.zeros(1 << settings.bits)
    every = (all_ + 1e-3) / (all_ + 1e-3).sum()
    added = settings.prior * len(all_)
    return np.log((wanted + added * every) / (wanted.sum() + added) / every)


def log_weight(text: Column, ratio: np.ndarray, docs: DataFrame) -> Column:
    """Mean log ratio over a text's n-grams; 0 for a text without words."""
    table = docs.sparkSession.sparkContext.broadcast(ratio)
    bits = int(math.log2(len(ratio)))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, last, places, rows in _places(texts, bits):
            sums = np.bincount(rows, table.value[places], last - first)
            out[first:last] = sums / np.maximum(np.bincount(rows, minlength=last - first), 1)
        return pa.array(out)

    return weigh(text.cast("string"))


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value, found by counting ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        slot = F.least(F.floor((F.col(column) - low) / ((high - low) / 1024)), F.lit(1023)).alias("slot")
        within = rows.where(F.col(column).between(low, high)).groupBy(slot)
        for row in sorted(within.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
        if row.n <= few:
            found = rows.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in found), reverse=True)[k - 1]
    return low


def resample(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", settings: Settings = Settings(),
             reference: DataFrame | None = None) -> DataFrame:
    """Weigh every document and choose as many as the labels say are good.

    ``labels`` has one row per judged document: ``key`` and ``quality`` (1 is
    good; null is no judgement).  At most ``labelled_rows`` labels are used.
    The good ones among ``docs`` are the target corpus.  Their share of the
    judged documents, plus ``slack`` standard errors, times the number of rows
    is the number of documents kept.

    With ``reference``, documents from before an earlier selection, the models, that share
    and the least weight that is kept come from there, and ``docs`` are only
    held against them.  An earlier filter that removed the bad texts which the labels know
    then does not make the rest pass unseen.

    Returns ``docs`` with ``log_weight``, ``noisy_weight`` and ``kept``; columns
    of these names are replaced.  Repeated rows get equal noise, so they are
    kept or go together, as do all rows that tie with the last one kept.  A
    null or empty text weighs 0, as the average text does.  Without any
    judgement every document is kept.
    """
    docs = docs.drop("log_weight", "noisy_weight", "kept")
    base = docs if reference is None else reference
    judged = label_documents(base.select(key, F.col(text).alias("_text")), labels, F.col("quality").cast("long"), key, settings.labelled_rows)
    good, seen = judged.agg(F.sum("_label"), F.count("*")).first()
    ratio = fit_ratio(judged.where("_label = 1").select("_text"), base.select(F.col(text).alias("_text")), "_text", settings)

    chance = (F.xxhash64(F.lit(settings.seed), F.col(key), F.length(text)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    plain = log_weight(F.col(text), ratio, docs)
    weighed, measured = (rows.withColumn("log_weight", plain).withColumn("noisy_weight", settings.sharpness * F.col("log_weight") - F.log(-F.log(chance)))
                         for rows in (docs, base.select(key, text)))
    if not seen or good == seen:
        return weighed.withColumn("kept", F.lit(True))
    weights = materialize(measured.select("noisy_weight"), "weights")
    rows, share = weights.count(), good / seen
    keep = min(rows, math.ceil(rows * (share + settings.slack * math.sqrt(share * (1 - share) / seen))))
    least = kth_largest(weights, "noisy_weight", keep) if keep else math.inf
    return weighed.withColumn("kept", F.col("noisy_weight") >= least)
