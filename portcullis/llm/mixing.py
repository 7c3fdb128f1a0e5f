"""Mix documents so that domains reach target shares of all tokens.

Documents belong to domains softly.  A classifier fitted on labelled texts
(one bag of hashed words per domain) gives each document a posterior over the
domains.  Each document then gets a rate, the number of times it is expected to
occur in the mix.  The rates are fitted by projected gradient descent: they
start at one, stay at or above zero, and minimise the squared gaps between the
domains' expected tokens and their targets.

A document's rate depends only on its posterior and on the few gaps that the
steps have seen so far.  So no rate is stored between the steps: each step reads
the posteriors, works the rates out again and sums the domains' tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.llm.labelled import LABELLED_ROWS, label_documents
from portcullis.llm.tally import count_places
from portcullis.llm.words import pieces
from portcullis.operators.iterate import materialize, release

MEMBERSHIP = "struct<n_tokens:bigint,posterior:array<double>,rate:double>"


class DomainModel(NamedTuple):
    domains: tuple[str, ...]
    evidence: np.ndarray    # log-likelihood of each hashed word, a row per domain
    prior: np.ndarray       # log share of each domain among the labelled texts


class MixPlan(NamedTuple):
    domains: tuple[str, ...]
    steps: np.ndarray       # a row per step: what it takes off the rate of a pure document of each domain
    target: np.ndarray      # tokens wanted of each domain
    reached: np.ndarray     # tokens expected of each domain


def fit_domains(labelled: DataFrame, text: str = "text", domain: str = "domain", bits: int = 16, most_domains: int = 64) -> DomainModel:
    """Fit the classifier on all rows that have a domain."""
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(domain).cast("string").alias("domain")).where("domain is not null")
    shares = {r.domain: r["count"] for r in rows.groupBy("domain").count().orderBy(F.desc("count"), "domain").limit(most_domains + 1).collect()}
    if len(shares) > most_domains:
        raise ValueError(f"more than {most_domains} domains")
    domains = tuple(sorted(shares))
    if not domains:
        return DomainModel(("all",), np.zeros((1, 1 << bits)), np.zeros(1))
    numbers = {name: k for k, name in enumerate(domains)}

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        of_rows = np.array([numbers[name] for name in batch["domain"].to_pylist()], np.int64)
        for piece in pieces(batch["text"]):
            yield (piece.words >> np.uint64(64 - bits)).astype(np.int64) + (of_rows[piece.first:piece.last][piece.rows()] << bits)

    counts = count_places(rows, places, len(domains) << bits).reshape(len(domains), -1) + 0.5
    prior = np.array([shares[name] for name in domains], float)
    return DomainModel(domains, np.log(counts / counts.sum(1, keepdims=True)), np.log(prior / prior.sum()))


def membership(text: Column, model: DomainModel, docs: DataFrame, steps: np.ndarray | None = None) -> Column:
    """A struct of the number of words, the posterior over ``model.domains`` and the rate.

    A text without words has the domains' shares as its posterior.  Rates are
    one before any ``steps`` of a fitted plan.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    steps = np.zeros((0, len(model.domains))) if steps is None else steps

    @F.arrow_udf(MEMBERSHIP)
    def classify(texts: pa.Array) -> pa.Array:
        _, evidence, prior = shared.value
        bits, wide = evidence.shape[1].bit_length() - 1, len(prior)
        tokens, found = np.zeros(len(texts), np.int64), np.zeros((len(texts), wide))
        for piece in pieces(texts):
            rows, places = piece.rows(), (piece.words >> np.uint64(64 - bits)).astype(np.int64)
            tokens[piece.first:piece.last] = np.diff(piece.bounds)
            for k in range(wide):
                found[piece.first:piece.last, k] = np.bincount(rows, evidence[k][places], piece.last - piece.first)
        found += prior
        found = np.exp(found - found.max(1, keepdims=True))
        found /= found.sum(1, keepdims=True)
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * wide), pa.array(found.ravel()))
        return pa.StructArray.from_arrays([pa.array(tokens), flat, pa.array(_rates(found, steps))], ["n_tokens", "posterior", "rate"])

    return classify(text.cast("string"))


def _rates(posteriors: np.ndarray, steps: np.ndarray) -> np.ndarray:
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(0., rates - posteriors @ step)
    return rates


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = batch["n_tokens"].to_numpy().astype(float)
    return tokens, batch["posterior"].flatten().to_numpy().reshape(len(tokens), -1)


def _sum_over(members: DataFrame, values) -> np.ndarray:
    """Sum an array over all batches of the memberships."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.ravel(values(*_matrix(batch))) for batch in batches if len(batch)), np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    rows = members.mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r.value for r in rows])


def fit_rates(members: DataFrame, domains: tuple[str, ...], weights: dict[str, float] | None = None, total: float | None = None,
              evenness: float = 0.7, tolerance: float = 1e-4) -> MixPlan:
    """Fit rates whose expected tokens per domain match the targets.

    ``members`` has the columns ``n_tokens`` and ``posterior`` of ``membership``.  ``weights`` gives each
    domain's share of the mix; by default the shares the domains have now,
    raised to the power ``evenness``, which favours small domains.  ``total`` is
    the number of tokens in the mix; by default the least for which no domain
    shrinks.  The steps end when one no longer lowers the gaps by ``tolerance``
    of the total.  Targets that no rates can reach, such as tokens of a domain
    without documents, are met as nearly as possible.
    """
    wide = len(domains)
    have = np.resize(_sum_over(members, lambda tokens, p: tokens @ p), wide)
    share = np.array([weights.get(name, 0.) for name in domains]) if weights else (have / max(have.sum(), 1)) ** evenness
    share = share / max(share.sum(), 1e-300)
    if total is None:
        total = max((h / s for h, s in zip(have, share) if s > 0), default=0.)
    target, steps = share * total, np.zeros((0, wide))
    if not have.sum():
        return MixPlan(domains, steps, target, have)
    scale = np.maximum(have, have.sum() * 1e-9)
    overlap = _sum_over(members, lambda tokens, p: (p * tokens[:, None]).T @ p).reshape(wide, wide)
    stride = 1 / np.linalg.eigvalsh(overlap / np.sqrt(np.outer(scale, scale))).max()
    reached, gap = have, np.inf
    while True:
        new_gap = float(np.sqrt(((reached - target) ** 2 / scale).sum() / total)) if total else 0.
        if new_gap < tolerance or gap - new_gap < tolerance * 0.1:
            return MixPlan(domains, steps, target, reached)
        gap = new_gap
        steps = np.vstack([steps, stride * (reached - target) / scale])
        reached = np.resize(_sum_over(members, lambda tokens, p, steps=steps: (tokens * _rates(p, steps)) @ p), wide)


def copies(rate: Column, *keys: Column, seed: int = 5) -> Column:
    """Whole copies whose mean over many documents is the rate, decided by a hash of the keys."""
    chance = F.xxhash64(F.lit(seed), *keys).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    return F.floor(rate + chance).cast("int")


def mix_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", domain: str = "lang",
                  weights: dict[str, float] | None = None, total: float | None = None, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Add to each document its posterior, its rate and its number of copies in the mix.

    The classifier learns the column ``domain`` from the documents that
    ``labels`` lists by ``key``; all other documents' domains are predicted
    from their texts.  Returns ``docs`` with ``n_tokens`` (words), ``posterior``
    (a map from domain to share), ``rate`` and ``copies``; columns of these
    names are replaced.

    Null and empty texts have no tokens and get the rate of an average
    document.  Repeated rows get equal rates and copies.  Without labelled
    documents there is one domain, ``all``.
    """
    docs = docs.drop("n_tokens", "posterior", "rate", "copies", "_member")
    known = label_documents(docs.select(key, F.col(text).alias("_text"), F.col(domain).alias("_domain")), labels, F.lit(1), key, labelled_rows)
    model = fit_domains(known, "_text", "_domain")
    compact = materialize(docs.select(membership(F.col(text), model, docs).alias("_member")).select("_member.n_tokens", "_member.posterior"), "members")
    plan = fit_rates(compact, model.domains, weights, total)
    release(compact)
    names = F.array(*(F.lit(name) for name in model.domains))
    members = docs.withColumn("_member", membership(F.col(text), model, docs, plan.steps))
    return (members.select(*docs.columns, F.col("_member.n_tokens").alias("n_tokens"), F.map_from_arrays(names, F.col("_member.posterior")).alias("posterior"),
                           F.col("_member.rate").alias("rate"))
            .withColumn("copies", copies(F.col("rate"), F.col(key), F.length(text))))
