"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.sinks.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with its component's smallest node.

    Alternates two steps until no edge changes.  The first links each node's
    larger neighbours to the smallest node around it, the second links the
    node itself and its smaller neighbours to that smallest node.  The edges
    end as stars around the smallest nodes.  Each step is one grouped minimum
    and one join, whose side of minima has a row per node; a node with very
    many neighbours is split by adaptive skew handling and never gathered.

    Returns ``node`` and ``component``; nodes without an edge are not listed.
    NULL nodes and edges from a node to itself are ignored.
    """
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    current, previous, step = scratch.keep(links, "edges-0"), None, 0
    while True:
        around = current.unionByName(current.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = around.groupBy("hi").agg(F.min("lo").alias("low")).select(
            F.col("hi").alias("node"), F.least("hi", "low").alias("low")
        )
        outer = (
            around.where("lo > hi")
            .join(nearest, F.col("hi") == F.col("node"))
            .select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
            .distinct()
        )
        step += 1
        outer = scratch.keep(outer, f"edges-{step}")
        smallest = outer.groupBy("hi").agg(F.min("lo").alias("low")).withColumnRenamed("hi", "node")
        inner = (
            outer.join(smallest, F.col("hi") == F.col("node"))
            .select(F.explode(F.array(F.struct("hi", "low"), F.struct(F.col("lo").alias("hi"), "low"))).alias("e"))
            .select(F.col("e.hi").alias("hi"), F.col("e.low").alias("lo"))
            .where("hi <> lo")
            .distinct()
        )
        step += 1
        inner = scratch.keep(inner, f"edges-{step}")
        state = inner.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        scratch.drop(f"edges-{step - 2}")
        scratch.drop(f"edges-{step - 1}")
        current = inner
        if state == previous:
            break
        previous = state
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
