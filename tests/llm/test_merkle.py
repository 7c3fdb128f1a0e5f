"""Merkle proofs against a tree built in plain Python; all rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from portcullis.llm import merkle


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fan: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of it on the way there."""
    ways, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, place):
            first = k - k % fan
            way.append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + fan])))
        nodes = [h("".join(nodes[k:k + fan])) for k in range(0, len(nodes), fan)]
        place = [k // fan for k in place]
    return nodes[0], ways


def expected(rows: list[tuple], fan: int) -> list[tuple]:
    groups = defaultdict(list)
    for order, group, leaf, found in rows:
        groups[group].append((order is not None, order or 0, leaf, found))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda r: r[:3])], fan) for name in names]
    root, outer = tree([top for top, _ in trees], fan)
    out = []
    for name, (subroot, ways), above in zip(names, trees, outer):
        for (known, order, leaf, found), way in zip(sorted(groups[name], key=lambda r: r[:3]), ways):
            node = found or leaf
            for left, right in way + above:
                node = h(left + node + right)
            proof = h("".join(left + right for left, right in way + above))
            out.append((name, order if known else None, leaf, subroot, root, proof, node, node == root))
    return sorted(out, key=repr)


def made_up_rows() -> list[tuple]:
    sizes = {"big": 100, "ten": 10, "nine": 9, "two": 2, "one": 1, "é": 4, "Z": 3, "": 3, None: 5}
    rows = [(k * 7 % 101, name, h(f"{name}{k}"), h("other") if k % 4 == 1 else None) for name, size in sizes.items() for k in range(size)]
    return rows + [(None, "ten", h("no order"), None), (3, "big", h("same place"), None), (2**60 + 1, "two", h("large"), None)]


@pytest.mark.parametrize("fan,height", [(3, 1), (3, 2), (2, 3), (3, 8)])
def test_proofs_match_plain_python(spark, fan, height):
    rows = made_up_rows()
    leaves = spark.createDataFrame(rows, "id long, part string, leaf string, found string").repartition(5)
    got = merkle.prove(leaves, "part", "id", fan, height)
    assert got.columns == ["part", "id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(rows, fan)


def test_few_leaves(spark):
    schema = "id long, part string, leaf string, found string"
    assert merkle.prove(spark.createDataFrame([], schema), "part", "id").count() == 0
    lone = merkle.prove(spark.createDataFrame([(1, "a", h("x"), None)], schema), "part", "id").first()
    assert lone.root == lone.subroot == lone.leaf == lone.folded_root and lone.proof_sha256 == h("") and lone.verified


def test_changed_documents_fail_their_proof(spark):
    texts = [(0, "a", "en", 3, "a\nb", "a\nb"), (1, "a", "en", 3, "a\nb", "ab"), (2, None, None, None, None, None), (3, "b", "en", 2, "é ", "é "),
             (None, "b", "en", 2, "c\n", "c\n"), (4, "b", "en", 0, "", None), *((k, "b", "en", 9, "same", "same") for k in range(10, 30))]
    docs = spark.createDataFrame(texts, "doc_id long, source string, lang string, n_chars int, text string, found_text string")
    got = {r.doc_id: r for r in merkle.prove_documents(docs).collect()}
    assert {k for k, r in got.items() if not r.verified} == {1, 4} and len(got) == len(texts)
    assert got[3].leaf == h("1:31:b2:en1:23:é ") and got[2].leaf == h("1:2----") and len({r.root for r in got.values()}) == 1
