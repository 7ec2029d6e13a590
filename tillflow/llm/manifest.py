"""Merkle manifest of a dataset, with a version for every edited document.

Documents are the leaves of one tree per source, and the sources' roots those
of a tree above. Any 16 neighbours hash into their parent. The tree is grown in
layers of aligned blocks, 256 nodes and their two levels of ancestors each:
a block is one row, and the blocks' roots are the nodes of the next layer.

The tree is persistent: an edit changes no stored node. It makes a version that
copies the leaf's ancestors, first within its block, then on through the layers
above, and shares every other node with the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import saved
from tillflow.operators.prefix import place_in_order
from tillflow.session import run_folder

FANOUT = 16
BLOCK = FANOUT * FANOUT


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts in a row, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its
    text, or a hyphen where it is null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` and its ``size``."""
    return place_in_order(nodes, "tree", order, run_folder(nodes.sparkSession, "manifest-order"))


def _joined(digests: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(digests, start, length), "")


def _blocks(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row per aligned block: its nodes in order, and their parents."""
    block = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", *carried))).alias("nodes")
    )
    runs = F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FANOUT).cast("int"))
    parents = F.transform(runs, lambda r: digest(_joined(F.col("nodes.digest"), r * FANOUT + 1, FANOUT)))
    return block.withColumn("parents", F.when(F.col("size") > 1, parents).otherwise(F.col("nodes.digest")))


def _roots(blocks: DataFrame) -> DataFrame:
    """The blocks' roots as the nodes of the next layer."""
    root = F.when(F.col("size") > FANOUT, digest(F.array_join("parents", ""))).otherwise(F.col("parents")[0])
    return blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"), root.alias("digest"))


def _siblings(blocks: DataFrame, above: DataFrame | None, carried: list[str]) -> DataFrame:
    """The nodes of ``blocks``, each with ``path``: for every level up to the
    top, the digests to the left and right of its ancestor, joined. ``above``
    has the same for the blocks' roots, and ``roots``, which are handed down;
    without it, the blocks are the top."""

    def beside(digests: Column, first: Column, at: Column) -> Column:
        left, right = _joined(digests, first + 1, at), _joined(digests, first + at + 2, FANOUT - 1 - at)
        return F.struct(left.alias("left"), right.alias("right"))

    def node(x: Column, i: Column) -> Column:
        run = F.floor(i / FANOUT).cast("int")
        low = F.when(F.col("size") > 1, beside(F.col("nodes.digest"), run * FANOUT, i % FANOUT))
        high = F.when(F.col("size") > FANOUT, beside(F.col("parents"), F.lit(0), run))
        return F.struct(*[x[c].alias(c) for c in ["position", "digest", *carried]], F.array_compact(F.array(low, high)).alias("levels"))

    if above is None:
        top = F.lit(None).cast("struct<subroot:string,root:string>")
        blocks = blocks.select("*", F.array().cast("array<struct<left:string,right:string>>").alias("_above"), top.alias("roots"))
    else:
        above = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_of"), F.col("path").alias("_above"), "roots")
        blocks = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_of")))
    nodes = blocks.select("tree", "roots", "_above", F.explode(F.transform("nodes", node)).alias("x"))
    return nodes.select("tree", "roots", "x.*", F.concat("x.levels", "_above").alias("path")).drop("levels")


def _grown(nodes: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The layers of all trees, leaves first. The last has one block per tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    layers = [saved(_blocks(nodes, carried), "manifest-layer")]
    while largest > BLOCK:
        layers.append(saved(_blocks(_roots(layers[-1]), []), "manifest-layer"))
        largest = -(-largest // BLOCK)
    return layers


def folded(start: Column, path: Column) -> Column:
    """``start`` and the digests of its ancestors up to the root, computed with
    the siblings in ``path``."""
    up = lambda copies, level: F.array_append(copies, digest(level["left"], F.element_at(copies, -1), level["right"]))
    return F.aggregate(path, F.array(start), up)


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves``: doc_id, source, digest and edited, the
    digest after an edit or null without one.

    One row per leaf: these columns, ``subroot`` (the root of its source),
    ``root``, ``path`` (its siblings on every level, left and right) and
    ``version`` (of an edited leaf: the new leaf and the copies of its
    ancestors, the last one being the version's root; null for others).
    Leaves of a source ascend by doc_id, null first and equal ids by digest;
    sources ascend by their UTF-8 bytes, null first. An empty table gives an
    empty manifest.
    """
    carried = ["doc_id", "edited"]
    leaves = leaves.select(F.col("source").alias("tree"), "doc_id", "digest", "edited")
    layers = _grown(numbered(leaves, ["doc_id", "digest"]), carried)
    subroots = _roots(layers[-1]).select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    upper = _grown(numbered(subroots, ["source"]), ["source"])

    paths = None
    for blocks in reversed(upper[1:]):
        paths = _siblings(blocks, paths, [])
    sources = _siblings(upper[0], paths, ["source"])
    roots = F.struct(F.col("digest").alias("subroot"), F.element_at(folded(F.col("digest"), F.col("path")), -1).alias("root"))
    paths = saved(sources.select(F.col("source").alias("tree"), F.lit(0).alias("position"), "path", roots.alias("roots")), "manifest-sources")
    for blocks in reversed(layers[1:]):
        paths = _siblings(blocks, paths, [])
    version = F.when(F.col("edited").isNotNull(), folded(F.col("edited"), F.col("path")))
    return _siblings(layers[0], paths, carried).select(
        "doc_id", F.col("tree").alias("source"), "digest", "edited", "roots.subroot", "roots.root", "path", version.alias("version")
    )
