"""Merkle manifest against a plain tree, over sources of all shapes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tillflow.llm.manifest import build_manifest, leaf_digest


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    found = []
    for nodes in tree[:-1]:
        run = place // 16 * 16
        found.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 16])))
        place //= 16
    return found


def test_equals_a_plain_tree(spark):
    # Sources of one leaf, of one run, of one leaf more than a run or a block, and with a null id.
    sizes = {None: 257, "a": 1, "b": 16, "é": 17, "Z": 300} | {f"s{i:02}": 2 for i in range(20)}
    leaves = [
        (i or None if source == "b" else i, source, joined(str(source), str(i)), joined("new", str(i)) if i % 5 == 0 else None)
        for source, n in sizes.items() for i in range(n)
    ]
    got = build_manifest(spark.createDataFrame(leaves, "doc_id long, source string, digest string, edited string")).collect()
    assert len(got) == len(leaves)
    found = {(r["source"], r["doc_id"]): r for r in got}

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([d for i, x, d, _ in leaves if x == s]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    place: dict = {}
    for doc_id, source, digest, edited in leaves:
        at = place[source] = place.get(source, -1) + 1
        row, path = found[source, doc_id], siblings(trees[source], at) + siblings(top, order.index(source))
        assert (row["digest"], row["subroot"], row["root"]) == (digest, trees[source][-1][0], top[-1][0])
        assert [tuple(level) for level in row["path"]] == path
        copies = [edited]
        for left, right in path if edited else []:
            copies.append(joined(left, copies[-1], right))
        assert row["version"] == (copies if edited else None)


def test_one_leaf_no_leaf_and_repeated_leaves(spark):
    schema = "doc_id long, source string, digest string, edited string, root string"
    one = build_manifest(spark.createDataFrame([(1, None, "d", "e", "x")], schema)).first()
    assert (one["subroot"], one["root"], one["path"], one["version"]) == ("d", "d", [], ["e"])
    assert build_manifest(spark.createDataFrame([], schema)).collect() == []
    twice = build_manifest(spark.createDataFrame([(1, "s", "d", None, "x")] * 2, schema)).collect()
    assert [r["root"] for r in twice] == [joined("d", "d")] * 2


def test_leaves_tell_null_from_empty_and_fields_apart(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (12, "é")], "a int, b string")
    got = [r[0] for r in rows.select(leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [joined("1:1", "-"), joined("1:1", "0:"), joined("2:12", "2:é")]
