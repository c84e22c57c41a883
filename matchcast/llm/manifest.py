"""A Merkle tree over a table's rows, to prove that a row is unchanged without the rest of the table.

Each row is a leaf. Rows of one group (a source, say) form a tree of their own,
in which three neighbouring nodes have one parent; the groups' roots form one
more tree in the same way, up to the root of the dataset.

Trees grow in aligned blocks of 243 nodes. A block keeps each of its levels as one
string of 64-character digests, so parents are hashes of fixed-width substrings,
and a node's siblings are the substrings beside it. The blocks' own roots
are the nodes of the next step, until a tree fits into one block. No task ever
holds more than one block of a tree, however large a group is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.spread import stored

#: Nodes with one parent.
RUN = 3
#: Levels that a block holds above its nodes, and the nodes of a full block.
DEPTH = 5
BLOCK = RUN ** DEPTH
#: Characters of a digest.
WIDTH = 64
SIBLINGS = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    """``entries`` has each row's id, tree, position and leaf; ``blocks`` the levels above the leaves and both roots."""

    entries: DataFrame
    blocks: DataFrame


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's ``position`` in its tree by ``order`` and the tree's ``total`` of nodes.

    Nodes are sorted across partitions; counts per partition then shift the
    running numbers, so a large tree is never numbered by one task.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "ordered-nodes") \
        .withColumn("part", F.shiftright("row", 33))
    parts = numbered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("tree", "part", F.sum("n").over(tree).alias("total"),
                          (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return numbered.join(shifts, ["tree", "part"]) \
        .select(*nodes.columns, (F.col("row") + F.col("shift")).alias("position"), "total")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(level.substr(i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of nodes, with all its levels."""
    members = F.array_sort(F.collect_list(F.struct("position", "node")))
    grouped = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")) \
        .agg(F.max("total").alias("total"), F.array_join(F.transform(members, lambda m: m["node"]), "").alias("level"))
    # A tree that fits into its block ends as soon as one node remains.
    depth = sum((F.col("total") > RUN ** d).cast("int") for d in range(DEPTH))
    steps = F.slice(F.array(*map(F.lit, range(DEPTH))), F.lit(1), depth)
    levels = F.aggregate(steps, F.array("level"), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    return stored(grouped.select("tree", "block", "total", levels.alias("levels")), "tree-blocks")


def _steps(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, of these blocks' roots, and so on until every tree has ended."""
    steps = [_blocks(nodes)]
    while not (unfinished := steps[-1].where(F.col("total") > BLOCK)).isEmpty():
        steps.append(_blocks(unfinished.select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.element_at("levels", -1).alias("node"))))
    return steps


def _siblings(position: Column) -> Column:
    """The digests left and right of a node and of its ancestors in a block with ``levels``."""
    def beside(level: Column, height: Column) -> Column:
        node = F.floor(position % BLOCK / F.pow(F.lit(RUN), height)).cast("int")
        run = level.substr((node - node % RUN) * WIDTH + 1, F.lit(RUN * WIDTH))
        own = node % RUN * WIDTH
        return F.struct(run.substr(F.lit(1), own).alias("left"), run.substr(own + WIDTH + 1, F.lit(RUN * WIDTH)).alias("right"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)


def _finished(steps: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The first step's blocks with ``above``, the siblings of everything above them, and the columns of ``trees``."""
    columns = ["above", "subroot", "root"]
    lower = None
    for step in reversed(steps):
        blocks = step.where(F.col("total") <= BLOCK).join(trees, "tree")
        if lower is not None:
            blocks = blocks.unionByName(step.where(F.col("total") > BLOCK).join(lower, ["tree", "block"]))
        last = F.floor(F.length(F.element_at("levels", 1)) / WIDTH).cast("int") - 1
        nodes = blocks.withColumn("place", F.explode(F.sequence(F.lit(0), last)))
        lower = nodes.select("tree", (F.col("block") * BLOCK + F.col("place")).alias("block"),
                             F.concat(_siblings(F.col("place")), "above").alias("above"), "subroot", "root")
    return stored(blocks.select("tree", "block", "levels", *columns), "manifest-blocks")


def _with_siblings(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Adds ``siblings``, from a node's own level to the root, and both roots to placed nodes."""
    found = nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).join(blocks, ["tree", "block"])
    return found.withColumn("siblings", F.concat(_siblings(F.col("position")), "above")).drop("block", "levels", "above")


def build_manifest(rows: DataFrame, row_id: str, group: str, columns: list[str]) -> Manifest:
    """The manifest of a table: leaves hash ``columns``, trees are per ``group``, in the order of ``row_id``.

    Null groups form a tree of their own, the first one. Rows that share an id are
    all leaves, in the order of their digests. An empty table has an empty manifest.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = stored(rows.select(F.col(f"`{row_id}`").alias("row_id"), key.alias("tree"), row_hash(columns).alias("node")), "leaves")
    entries = _placed(leaves, ["row_id", "node"])
    steps = _steps(entries)
    roots = None
    for step in steps:
        ended = step.where(F.col("total") <= BLOCK).select(F.lit("").alias("tree"), F.col("tree").alias("member"),
                                                           F.element_at("levels", -1).alias("node"))
        roots = ended if roots is None else roots.unionAll(ended)
    members = _placed(roots, ["member"])
    top = _steps(members)
    root = top[-1].select("tree", F.array().cast(SIBLINGS).alias("above"), F.lit("").alias("subroot"),
                          F.element_at("levels", -1).alias("root"))
    trees = _with_siblings(members, _finished(top, root)).select(
        F.col("member").alias("tree"), F.col("siblings").alias("above"), F.col("node").alias("subroot"), "root")
    return Manifest(entries.withColumnRenamed("node", "leaf"), _finished(steps, trees))


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the digests beside it and its ancestors."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verify_rows(manifest: Manifest, rows: DataFrame, row_id: str, columns: list[str]) -> DataFrame:
    """Checks a copy of the table, or any part of it, against a manifest.

    Returns for each row of the copy its id as ``row_id``, the manifest's ``leaf``,
    ``subroot``, ``root`` and ``siblings`` for that id, the ``folded_root`` that the
    row as it is now leads to, and ``verified``, whether this is the manifest's
    root. An id that the manifest lacks is not verified, with nulls for the rest.
    Where it has an id several times, the first entry counts. A null id is an id.
    """
    current = rows.select(F.col(f"`{row_id}`").alias("row_id"), row_hash(columns).alias("current"))
    first = manifest.entries.groupBy("row_id").agg(F.min(F.struct("tree", "position", "leaf")).alias("entry")) \
        .select(F.col("row_id").alias("known_id"), "entry.*")
    known = current.join(first, F.col("row_id").eqNullSafe(F.col("known_id")), "left").drop("known_id")
    found = _with_siblings(known.where("leaf IS NOT NULL"), manifest.blocks)
    folded = folded_root(F.col("current"), F.col("siblings"))
    checked = found.select("row_id", "leaf", "subroot", "root", "siblings", folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    unknown = known.where("leaf IS NULL").select("row_id", *[F.lit(None).cast(checked.schema[c].dataType).alias(c)
                                                             for c in checked.columns[1:-1]], F.lit(False).alias("verified"))
    return checked.unionByName(unknown)


def siblings_hash(siblings: Column) -> Column:
    """SHA-256 of a proof's digests, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)
