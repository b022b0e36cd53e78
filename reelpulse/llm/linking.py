"""Groups of linked nodes, found without listing all pairs inside a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, group) for every node of the links (a, b); group is the smallest connected node.

    Each round hangs every node below its smallest neighbour, follows the new parents twice and
    keeps only links between different parents, so the links shrink until none is left. No links
    give an empty table.
    """
    open_links = stored(links.select("a", "b").where("a <> b").distinct())
    groups = None
    while groups is None or not open_links.isEmpty():
        both = open_links.union(open_links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("up"))
        for _ in range(2):
            above = parents.select(F.col("node").alias("up"), F.col("up").alias("higher"))
            parents = parents.join(above, "up", "left").select("node", F.coalesce("higher", "up").alias("up"))
        parents = stored(parents)
        for end in ("a", "b"):
            moved = parents.select(F.col("node").alias(end), F.col("up").alias("to"))
            open_links = open_links.join(moved, end).drop(end).withColumnRenamed("to", end)
        open_links = stored(open_links.select("a", "b").where("a <> b").distinct())
        if groups is None:
            groups = parents.select("node", F.col("up").alias("group"))
        else:
            later = parents.select(F.col("node").alias("group"), "up")
            groups = stored(groups.join(later, "group", "left").select("node", F.coalesce("up", "group").alias("group")))
    return groups


def link_buckets(
    keys: DataFrame,
    near: Callable[[Column, Column], Column],
    marks: DataFrame | None = None,
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """(node, group) of nodes linked to another node; nodes without links are left out.

    `keys` has (key, node), partitioned by key, with each node at most once under a key. Two nodes are linked if they
    share a key, `near` holds for their marks and `verify` keeps their pair (a, b). `marks` has
    (node, mark); without it a node is its own mark.

    The result is that of checking all pairs under a key, without listing them: first each node is
    checked against one member picked from its bucket, which joins most of a large group. Pairs are
    then formed only in buckets that still hold several groups, and only across groups, from the
    nodes outside the bucket's largest group.
    """
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    members = keys.join(shared, "key")
    members = stored(members.join(marks, "node") if marks else members.withColumn("mark", F.col("node")))
    picked = members.groupBy("key").agg(F.min_by(F.struct("node", "mark"), F.xxhash64("node", "key")).alias("head"))
    stars = members.join(picked, "key").where("node <> head.node").where(near(F.col("mark"), F.col("head.mark")))
    stars = stored(verify(stars.select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()))

    found = components(stars)
    grouped = members.join(found, "node", "left").select("key", "node", "mark", F.coalesce("group", "node").alias("group"))
    sizes = grouped.groupBy("key", "group").count()
    mixed = sizes.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    grouped = stored(grouped.join(mixed.drop("groups"), "key"))
    left, right = grouped.where(F.col("group") != F.col("main")).alias("l"), grouped.alias("r")
    across = (
        left.join(right, F.col("l.key") == F.col("r.key"))
        .where(F.col("l.group") != F.col("r.group"))
        .where((F.col("r.group") == F.col("r.main")) | (F.col("l.node") < F.col("r.node")))
        .where(near(F.col("l.mark"), F.col("r.mark")))
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    )
    across = stored(verify(across.distinct()))
    return found if across.isEmpty() else components(stars.union(across))
