"""A dataset manifest: hash trees over all records, for proofs that a record is unchanged.

Records are the leaves, in order, of one tree for each group (for example each
source); the groups' roots are in turn the leaves of a top tree.  A node is the
SHA-256 of up to 16 children's hexadecimal digests.

The nodes are kept in an append-only log.  Builders work on aligned ranges of 256
neighbouring nodes, side by side, and write each range's nodes in the order in
which they are completed: 16 children, their parent, the next 16, and so on, with
the range's own root last.  These roots are the next layer's nodes.  As every
subtree before a node is full, its size is known, and with it the position of any
node in the log row.  Siblings are read from those positions, without a search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sinks.scratch import Scratch

ARITY = 16
#: Neighbouring nodes that one builder joins, two levels of the tree.
RANGE = ARITY * ARITY
LOG_ROW = "tree long, size long, range long, nodes array<string>"
#: A proof has a step for each level: the node's place among its siblings, and these.
PROOF = "array<struct<place:int, siblings:array<string>>>"


def digest(parts: Column) -> Column:
    """Hexadecimal SHA-256 of an array's strings written one after the other."""
    return F.sha2(F.concat_ws("", parts), 256)


def record_digest(columns: Sequence[str]) -> Column:
    """Hexadecimal SHA-256 of a record: each value as ``<bytes>:<text>``, or ``-`` if NULL."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.array(*map(field, columns)))


# -- positions in a log row ----------------------------------------------------
def parent_position(run: Column, leaves: Column) -> Column:
    """Position (from 0) of the parent of a range's ``run``-th 16 children, if the range has ``leaves``.

    Before it stand all children up to its last one, and one parent for each earlier run.
    """
    return F.least((run + 1) * ARITY, leaves) + run


def completed(children: Column, two_levels: Column) -> Column:
    """A range's nodes in the order in which they are completed."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(children) / ARITY).cast("int") - 1)

    def run(i: Column) -> Column:
        return F.transform(
            F.array(F.slice(children, i * ARITY + 1, F.lit(ARITY))), lambda c: F.concat(c, F.array(digest(c)))
        )[0]

    lower = F.flatten(F.transform(runs, run))
    # The parents are found by their positions.
    upper = lambda nodes: F.concat(
        nodes, F.array(digest(F.transform(runs, lambda i: F.get(nodes, parent_position(i, F.size(children))))))
    )
    return F.when(two_levels, F.transform(F.array(lower), upper)[0]).otherwise(lower)


def steps(nodes: Column, place: Column, size: Column) -> Column:
    """The proof of node ``place`` of a layer with ``size`` nodes, up to the root of its range."""
    within = place % RANGE
    leaves = F.least(F.lit(RANGE), size - place + within).cast("int")
    own, run = (within % ARITY).cast("int"), F.floor(within / ARITY).cast("int")
    children = F.slice(nodes, run * (ARITY + 1) + 1, F.least(F.lit(ARITY), leaves - run * ARITY))
    runs = F.sequence(F.lit(0), F.ceil(leaves / ARITY).cast("int") - 1)
    parents = F.transform(F.filter(runs, lambda i: i != run), lambda i: F.get(nodes, parent_position(i, leaves)))
    lower = F.struct(own.alias("place"), F.filter(children, lambda _, i: i != own).alias("siblings"))
    upper = F.struct(run.alias("place"), parents.alias("siblings"))
    return F.when(size > ARITY, F.array(lower, upper)).otherwise(F.array(lower)).cast(PROOF)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def up(node: Column, step: Column) -> Column:
        place, siblings = step["place"], step["siblings"]
        return F.sha2(
            F.concat_ws("", F.slice(siblings, F.lit(1), place), node, F.slice(siblings, place + 1, F.lit(ARITY))), 256
        )

    return F.aggregate(proof, leaf, up)


# -- order ---------------------------------------------------------------------
def numbered(rows: DataFrame, scratch: Scratch, name: str, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in the given order over the whole table."""
    ordered = scratch.keep(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), name)
    # The id has the writing task's number above 33 bits that count its rows.
    ordered = ordered.withColumn("task", F.shiftright("at", 33))
    counts = ordered.groupBy("task").agg(F.count("*").alias("n"))
    # One row for each task.
    before = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(F.broadcast(before), "task").select(*rows.columns, place.alias("place"))


def occurrence(*order: str) -> Column:
    """Tells rows that share a ``doc_id`` apart."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))


class NodeLog:
    """The log of any number of trees, a folder for each layer of ranges."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def layer(self, number: int) -> DataFrame:
        """The log rows of one layer, each with its own root's place among the next layer's nodes."""
        rows = self.spark.read.schema(LOG_ROW).parquet(f"{self.folder}/layer-{number}")
        return rows.select("tree", F.ceil(F.col("size") / RANGE).alias("size"), F.col("range").alias("place"), "nodes")

    def append(self, nodes: DataFrame) -> DataFrame:
        """Write all nodes above the leaves ``nodes``; returns each ``tree`` and its root's ``digest``.

        ``nodes`` has ``tree``, the tree's ``size``, ``place`` (from 0) and ``digest``.
        """
        columns, number, roots = ["tree", "size", "place", "digest"], 0, nodes.where("size = 1").select("tree", "digest")
        while not (joined := nodes.where("size > 1").select(*columns)).isEmpty():
            ranges = joined.groupBy("tree", "size", F.floor(F.col("place") / RANGE).alias("range"))
            # At most 256 nodes each.
            children = ranges.agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes"))
            log = children.withColumn("nodes", completed(F.col("nodes"), F.col("size") > ARITY))
            log.write.mode("errorifexists").parquet(f"{self.folder}/layer-{number}")
            nodes = self.layer(number).withColumn("digest", F.element_at("nodes", -1))
            roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest"))
            number += 1
        return roots

    def prove(self, nodes: DataFrame, roots: DataFrame | None, layers: int, number: int = 0) -> DataFrame:
        """``nodes`` (as for ``append``, with any further columns) with their ``proof``.

        ``roots`` has each ``tree`` and, as ``above``, the proof of its root in whatever
        tree it belongs to; its other columns are passed on.  None stands for roots that
        belong to no other tree.  A range's root is proved
        first, in the layer above, and that proof is shared by all nodes of the range.
        """
        alone = nodes.where("size = 1")
        if roots is None:
            alone = alone.withColumn("proof", F.array().cast(PROOF))
        else:
            alone = alone.join(roots, "tree").withColumnRenamed("above", "proof")
        if number == layers:
            return alone
        ranges = self.prove(self.layer(number), roots, layers, number + 1).drop("size")
        ranges = ranges.withColumnsRenamed({"place": "range", "nodes": "log_nodes", "proof": "above"})
        below = nodes.where("size > 1").withColumn("range", F.floor(F.col("place") / RANGE)).join(ranges, ["tree", "range"])
        proof = F.concat(steps(F.col("log_nodes"), F.col("place"), F.col("size")), F.col("above"))
        return alone.unionByName(below.withColumn("proof", proof).select(*alone.columns))


def layers_of(size: int) -> int:
    """How many layers a tree with ``size`` leaves has in the log."""
    count = 0
    while size > 1:
        size, count = -(-size // RANGE), count + 1
    return count


class Manifest:
    """The manifest in ``folder``: leaves, groups, the log of nodes and, written last, the root."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.lower = NodeLog(spark, f"{self.folder}/log")
        self.upper = NodeLog(spark, f"{self.folder}/top-log")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; None for an empty one."""
        found = self.table("root").first()
        return found and found.digest

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Leaves with ``subroot``, their group's root, and ``proof``, the siblings up to the dataset's root.

        ``leaves`` are rows of the table ``leaves``, all by default; further columns are passed on.
        """
        leaves = self.table("leaves") if leaves is None else leaves
        largest, groups = self.table("leaves").agg(F.max("size"), F.countDistinct("tree")).first()
        subroots = self.upper.prove(self._subroots(), None, layers_of(groups))
        roots = subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
        return self.lower.prove(leaves, roots, layers_of(largest or 0)).drop("tree", "size", "place")

    def _subroots(self) -> DataFrame:
        """The groups' roots as leaves of the top tree."""
        roots = self.table("subroots")
        return roots.select(
            F.lit(0).cast("long").alias("tree"), F.lit(roots.count()).alias("size"), F.col("tree").alias("place"), "digest"
        )

    def check(self, docs: DataFrame, columns: Sequence[str], doc_id: str = "doc_id") -> DataFrame:
        """Whether records are still those of the manifest; one row for each leaf.

        Returns ``doc_id``, ``leaf``, ``subroot``, ``proof``, ``root``, ``folded_root``
        (what follows from the record given now and the stored siblings) and
        ``verified``.  A record that is missing from ``docs`` has a NULL
        ``folded_root`` and is not verified; one that the manifest lacks is not
        listed.  Rows that share an id are matched in the order of their digests.
        """
        now = docs.select(F.col(doc_id).alias("doc_id"), record_digest(columns).alias("now"))
        now = now.select(F.col("doc_id").alias("id"), "now", occurrence("now").alias("number"))
        leaves = self.table("leaves").withColumn("occurrence", occurrence("digest"))
        same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("occurrence") == F.col("number"))
        # Matched before the proofs are read, which are much longer than the digests.
        matched = leaves.join(now, same, "left").drop("id", "number", "occurrence")
        root = F.lit(self.root).cast("string")
        folded = F.when(F.col("now").isNotNull(), fold(F.col("now"), F.col("proof")))
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        found = self.proofs(matched).select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", "proof", root.alias("root"), folded.alias("folded_root")
        )
        return found.withColumn("verified", verified)


def write_manifest(
    docs: DataFrame, folder: str, scratch: Scratch, columns: Sequence[str], group: str = "source", doc_id: str = "doc_id"
) -> Manifest:
    """Write the manifest of ``docs`` to a new ``folder``.

    ``columns`` are the values that a leaf covers, in this order.  Groups are ordered
    by their text's bytes and leaves by ``doc_id``, both with NULL first; rows that
    share an id are ordered by their digests.  An empty table has no root.
    """
    found = docs.select(F.col(group).alias("group"), F.col(doc_id).alias("doc_id"), record_digest(columns).alias("digest"))
    ascending = F.col("group").asc_nulls_first()
    records = numbered(
        scratch.keep(found, "records"), scratch, "ordered", ascending, F.col("doc_id").asc_nulls_first(), F.col("digest")
    )
    groups = records.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    groups = numbered(groups, scratch, "groups", ascending).withColumnsRenamed({"place": "tree", "group": "name"})
    leaves = records.join(groups, F.col("group").eqNullSafe(F.col("name"))).withColumn("place", F.col("place") - F.col("start"))
    manifest = Manifest(docs.sparkSession, folder)
    write = lambda rows, name: rows.write.mode("errorifexists").parquet(f"{manifest.folder}/{name}")
    write(leaves.select("doc_id", "digest", "tree", "size", "place"), "leaves")
    write(manifest.lower.append(manifest.table("leaves")), "subroots")
    write(manifest.upper.append(manifest._subroots()).select("digest"), "root")
    return manifest
