"""Find license notices: fixed phrases, and runs of words that resemble templates.

The second part is an exact set-similarity join of runs of words with
templates.  A run may cross line breaks, since notices are wrapped, and is at
most twice as long as the template.  It matches when it contains at least a
given share of the template's distinct words, so that a few may be changed or
missing, but none of those that name the license: with another name or version
it is another license.  Template words are ordered by their frequency in the
whole corpus, rarest first.  A template is only compared with the surroundings
of its rarest naming word or, if it has none and k of its n words must be
present, of its n - k + 1 rarest words (prefix filter), and only where k words
or more are present.  No matching run is missed; of overlapping ones, the one
most like the template is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.llm.tally import count_places
from portcullis.llm.words import NOT_ALNUM, Piece, pieces

#: Labels by the phrases that state them outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Usual wordings of license notices, each with the words that tell its license from others.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ""),
    ("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at apache org", "apache"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ""),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "commons attribution"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "commons noncommercial"),
)

MATCHES = "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,blocks:array<struct<label:string,first_word:bigint,last_word:bigint,containment:double>>>"


class Template(NamedTuple):
    label: str
    words: np.ndarray   # distinct, from rare to frequent
    needed: int         # how many of them must be present
    naming: np.ndarray  # those that must all be present, from rare to frequent
    longest: int        # words that a matching run may have

    def anchors(self) -> np.ndarray:
        """Words of which every match holds at least one."""
        return self.naming[:1] if len(self.naming) else self.words[:len(self.words) - self.needed + 1]


class Templates(NamedTuple):
    """Phrases and templates as hashed words."""

    phrases: tuple[tuple[str, np.ndarray], ...]
    templates: tuple[Template, ...]


def _hashes(text: str) -> np.ndarray:
    return next(pieces(pa.array([text]), NOT_ALNUM)).words


def order_templates(docs: DataFrame, text: str = "text", threshold: float = 0.8, phrases=PHRASES, templates=TEMPLATES) -> Templates:
    """Order the templates' words by how often the whole corpus uses them."""
    vocabulary = np.unique(np.concatenate([_hashes(words) for _, words, _ in templates]))

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch[0], NOT_ALNUM):
            at = np.minimum(np.searchsorted(vocabulary, piece.words), len(vocabulary) - 1)
            yield at[vocabulary[at] == piece.words]

    counts = count_places(docs.select(F.col(text).cast("string")), places, len(vocabulary))
    ordered = []
    for label, words, naming in templates:
        hashes = _hashes(words)
        found = np.unique(hashes)
        found = found[np.argsort(counts[np.searchsorted(vocabulary, found)], kind="stable")]
        ordered.append(Template(label, found, int(np.ceil(threshold * len(found) - 1e-9)), found[np.isin(found, _hashes(naming))], 2 * len(hashes)))
    return Templates(tuple((label, _hashes(phrase)) for phrase, label in phrases.items()), tuple(ordered))


def _phrase_places(piece: Piece, phrase: np.ndarray) -> np.ndarray:
    """The words of a piece at which a phrase starts and ends within one text."""
    count = len(piece.words) - len(phrase) + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(piece.words[:count] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[piece.words[at + k] == word]
    return at[np.searchsorted(piece.bounds, at, "right") == np.searchsorted(piece.bounds, at + len(phrase) - 1, "right")]


def _runs(words: np.ndarray, template: Template) -> Iterator[tuple[int, int, float]]:
    """First and last word and containment of the runs in ``words`` that match a template."""
    latest: dict[int, int] = {}   # template words by where they last stood, the latest at the end
    best = None
    naming = template.naming.tolist()
    at = np.flatnonzero(np.isin(words, template.words))
    for last, word in zip(at.tolist(), words[at].tolist()):
        latest.pop(word, None)
        latest[word] = last
        if len(latest) < template.needed or not all(name in latest for name in naming):
            continue
        named = min((latest[name] for name in naming), default=last)
        for held, first in enumerate(reversed(latest.values()), 1):
            if last - first >= template.longest:
                break
            if held < template.needed or first > named:
                continue
            if best and first > best[2]:
                yield best[1:]
                best = None
            alike = held / (len(template.words) + last - first + 1 - held)
            if best is None or alike > best[0]:
                best = alike, first, last, held / len(template.words)
    if best:
        yield best[1:]


def _blocks(piece: Piece, templates: tuple[Template, ...], rare: np.ndarray) -> Iterator[tuple[int, str, int, float]]:
    """Matching runs: the word that starts each, its label, its end and its containment."""
    near = np.minimum(np.searchsorted(rare, piece.words), len(rare) - 1)
    hits = np.flatnonzero(rare[near] == piece.words)
    for template in templates if len(hits) else ():
        anchors = hits[np.isin(piece.words[hits], template.anchors())]
        if not len(anchors):
            continue
        row = np.searchsorted(piece.bounds, anchors, "right")
        starts = np.maximum(anchors - template.longest + 1, piece.bounds[row - 1])
        ends = np.minimum(anchors + template.longest, piece.bounds[row])
        apart = starts[1:] >= ends[:-1]
        for start, end in zip(starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist()):
            words = piece.words[start:end]
            if np.isin(template.words, words).sum() >= template.needed:
                for first, last, share in _runs(words, template):
                    yield start + first, template.label, start + last, share


def find_licenses(docs: DataFrame, templates: Templates, text: str = "text") -> DataFrame:
    """Add ``licenses``, a struct of what each whole text says about its license.

    Words are runs of letters and digits, with A-Z as a-z and every character
    beyond ASCII as a letter; they are numbered from 0.  ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` describe the places where a
    phrase's words follow each other.  ``blocks`` lists the runs of words that
    match a template, with their labels, first and last words and containment.

    Null and empty texts have no words and no matches.  A column named
    ``licenses`` is replaced; repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(templates)

    @F.arrow_udf(MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        phrases, ordered = shared.value
        rare = np.unique(np.concatenate([template.anchors() for template in ordered]))
        rows = [{"n_words": 0, "n_base": 0, "first_word": None, "last_word": None, "base_labels": [], "blocks": []} for _ in range(len(texts))]
        for piece in pieces(texts, NOT_ALNUM):
            for row, count in enumerate(np.diff(piece.bounds).tolist()):
                rows[piece.first + row]["n_words"] = count

            def place(word: int) -> tuple[dict, int]:
                row = int(np.searchsorted(piece.bounds, word, "right")) - 1
                return rows[piece.first + row], word - int(piece.bounds[row])

            for label, phrase in phrases:
                for word in _phrase_places(piece, phrase).tolist():
                    row, at = place(word)
                    row["n_base"] += 1
                    row["first_word"] = at if row["first_word"] is None else min(at, row["first_word"])
                    row["last_word"] = at if row["last_word"] is None else max(at, row["last_word"])
                    if label not in row["base_labels"]:
                        row["base_labels"].append(label)
            for start, label, end, share in _blocks(piece, ordered, rare):
                row, at = place(start)
                row["blocks"].append({"label": label, "first_word": at, "last_word": at + end - start, "containment": share})
        kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                          ("blocks", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())])))])
        return pa.array(rows, kind)

    return docs.withColumn("licenses", scan(F.col(text).cast("string")))
