"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each.

The rows of each language are the leaves of a tree, by ascending id.  Level by
level, runs of :data:`FANOUT` neighbouring nodes become one parent; the roots of
the languages are the leaves of one more tree, whose root stands for the whole
dataset.  On each level the siblings of a node come from lag and lead columns at
fixed offsets, masked where they would leave the node's run, and the first node
of each run hashes the parent.  The proofs are then passed down from the roots.

``H`` is the lower-case hexadecimal SHA-256 of its inputs joined together,
digests as hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored
from plantledger.operators.relational import number_rows

#: Nodes that share a parent.
FANOUT = 8
#: Nodes of a level that one window holds: whole runs, so that no sibling lies outside.
_BLOCK = FANOUT ** 4
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """``H`` of the values, each as its UTF-8 byte count, a colon and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree, pos, nodes, digest``) with the digests to the ``left`` and ``right`` in the node's run."""
    slot = F.col("pos") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("nodes") - F.col("pos") + slot)
    near = Window.partitionBy("tree", F.expr(f"pos div {_BLOCK}")).orderBy("pos")
    left = [F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("digest", k).over(near)) for k in range(1, FANOUT)]
    return nodes.withColumn("left", F.concat_ws("", *left)).withColumn("right", F.concat_ws("", *right))


def _levels(leaves: DataFrame, job: str) -> list[DataFrame]:
    """Every level of the trees from the leaves up, each with its siblings, until each tree is down to one node."""
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    levels = [stored(_siblings(leaves), job)]
    while most > 1:
        most = -(-most // FANOUT)
        parents = levels[-1].where((F.col("nodes") > 1) & (F.col("pos") % FANOUT == 0)).select(
            "tree", F.expr(f"pos div {FANOUT}").alias("pos"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        levels.append(stored(_siblings(parents), job))
    return levels


def _subroots(levels: Sequence[DataFrame]) -> DataFrame:
    """``tree, digest`` of the last node of each tree."""
    tops = [level.where("nodes = 1").select("tree", "digest") for level in levels]
    out = tops[0]
    for t in tops[1:]:
        out = out.unionByName(t)
    return out


def _with_paths(levels: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path`` (siblings from the leaf up) and the columns that ``above`` has for their tree.

    ``above`` has one row per tree: ``tree``, the ``path`` from its root on, and
    others.  It joins the one node at the top of each tree and travels down from
    there, so no join has a key that many nodes share.
    """
    extra = [c for c in above.columns if c not in ("tree", "path")]
    paths = None
    for level in reversed(levels):
        top = level.where("nodes = 1").join(above, "tree")
        if paths is not None:
            parents = paths.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), "path", *extra)
            below = (level.where("nodes > 1")
                     .join(parents, (F.col("tree") == F.col("_tree")) & (F.expr(f"pos div {FANOUT}") == F.col("_pos")))
                     .drop("_tree", "_pos")
                     .withColumn("path", F.concat(F.array(F.struct("left", "right")), F.col("path"))))
            top = top.unionByName(below)
        paths = top
    return paths.drop("left", "right", "nodes", "pos")


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda digest, at: F.sha2(F.concat(at["left"], digest, at["right"]), 256))


def merkle_manifest(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str,
                    others: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: ``id, leaf, subroot, root, path``, and ``others`` computed from it.

    A leaf is :func:`row_digest` of ``columns``.  The leaves of each value of
    ``group_col`` (NULL is a group of its own and comes first) form a tree by
    ascending id; rows with equal ids follow by digest, so equal rows take
    places next to each other, and rows without an id come first.  A group of one
    row has its leaf as its root.  An empty table gives no rows and has no root.
    Other columns of ``rows`` play no part.
    """
    others = others or {}
    leaves = stored(rows.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(c) for c in columns]).alias("digest"), *[v.alias(k) for k, v in others.items()]), "manifest-leaves")
    placed = number_rows(leaves, ["id", "digest"], "pos", start=0, group=["tree"], count_out="nodes")
    levels = _levels(placed, "manifest-nodes")
    groups = number_rows(_subroots(levels).withColumnRenamed("tree", "group"), ["group"], "pos", start=0,
                         count_out="nodes").withColumn("tree", F.lit(""))
    upper = _levels(groups, "manifest-roots")
    root = _subroots(upper).select("tree", F.col("digest").alias("root"), F.array().cast(
        "array<struct<left:string,right:string>>").alias("path"))
    above = stored(_with_paths(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
                   "manifest-groups")
    return _with_paths(levels, above).select("id", F.col("digest").alias("leaf"), "subroot", "root", "path", *others)


def run_merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether each still proves its place after a third of them were altered.

    Altered documents have the capital letters A-Z of their text in lower case,
    so those without such letters stay as they were and still verify.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    now = row_digest([F.when(chosen, altered).otherwise(F.col("text")) if c == "text" else F.col(c) for c in DOCUMENT_COLUMNS])
    found = merkle_manifest(docs, DOCUMENT_COLUMNS, "doc_id", "lang", {"now": now})
    proof = F.sha2(F.array_join(F.transform("path", lambda at: F.concat(at["left"], at["right"])), ""), 256)
    return (found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof.alias("proof_sha256"),
                         fold(F.col("now"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
