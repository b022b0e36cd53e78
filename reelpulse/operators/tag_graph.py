"""The hashtag co-occurrence graph: connected clusters and a random-walk score.

Two tags are linked when they share a post.  Neither job lists tag pairs:
a post with t tags would give t*(t-1)/2 pairs, and a common tag would gather
its whole neighbourhood.  Both work on post-tag memberships instead, which
grow linearly with the data.

Memberships are partitioned by post once and persisted, so the per-post
sums and joins of every step run without moving them; only per-tag partial
sums cross the network.  Per-step results cut their lineage with
``DataFrame.checkpoint()`` into the shared checkpoint folder, so a lost
executor costs one step, not the whole job.  The
figures that decide when to stop are observed while a step is written, so
each step runs as one job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelpulse.config import ensure_checkpoint_dir


def memberships(posts: DataFrame) -> DataFrame:
    """Distinct ``(seq, tag)`` pairs with the post's number of distinct tags ``k``."""
    distinct_tags = F.array_distinct("tags")
    return posts.select("seq", F.size(distinct_tags).alias("k"), F.explode(distinct_tags).alias("tag"))


def cooccurrence_components(posts: DataFrame) -> DataFrame:
    """Per tag: its component (smallest tag in it) and the component's size.

    Every tag of a post starts linked to the post; a round sets each post's
    label to the least label of its tags, each tag's label to the least label
    of its posts, then lets labels jump to their own label's label.  Labels
    only fall and stay inside the component, so the rounds stop at the least
    tag of each component.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    # Memberships are laid out by post once and kept (see tag_rank).
    m = memberships(posts).select("seq", "tag").repartition("seq").persist(StorageLevel.MEMORY_AND_DISK)
    labels = m.select("tag").distinct().select("tag", F.col("tag").alias("label")).checkpoint()
    step = 0
    while True:
        post_label = m.join(labels, "tag").groupBy("seq").agg(F.min("label").alias("pl"))
        offered = m.join(post_label, "seq").groupBy("tag").agg(F.min("pl").alias("offer"))
        hooked = (labels.join(offered, "tag", "left")
                  .select("tag", F.col("label").alias("old"),
                          F.least("label", F.coalesce("offer", "label")).alias("label")))
        parent = hooked.select(F.col("tag").alias("label"), F.col("label").alias("grand"))
        step += 1
        seen = Observation(f"components-step-{step}")
        jumped = (hooked.join(parent, "label", "left")
                  .select("tag", "old", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .observe(seen, F.count(F.when(F.col("label") != F.col("old"), True)).alias("changed"))
                  .checkpoint())
        labels = jumped.select("tag", "label")
        if seen.get["changed"] == 0:
            break
    m.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("tag", F.col("label").alias("component"), "component_size")


def tag_rank(posts: DataFrame, damping: float = 0.85, relative_error: float = 1e-4) -> DataFrame:
    """Random-walk score of every tag over co-occurrence weights.

    w(a, b) is the number of posts holding both tags and W(a) the sum of
    w(a, .).  Scores solve r(v) = (1-d)/N + d * (sum_a r(a) w(a,v) / W(a) +
    dangling/N), where tags with W(a) = 0 spread their score evenly.  Through
    the posts, sum_a r(a) w(a,v)/W(a) = sum over posts p holding v of
    (X(p) - x(v)), with x(a) = r(a)/W(a) and X(p) the sum of x over p's tags,
    so each step is two joins and two aggregations over memberships.

    The start is the walk's stationary distribution without jumps (W(v)/sum W,
    mixed with the uniform jump).  A step is a contraction by d in L1, so
    after a step that moved the scores by delta the error is at most
    delta * d / (1 - d); since every score is at least (1-d)/N, iteration
    stops once that bound is below ``relative_error`` of the smallest score.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    # Memberships are laid out by post once and kept; every step then sums
    # and joins by post without moving them again.
    m = memberships(posts).repartition("seq").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = (m.groupBy("tag").agg(F.sum(F.col("k") - 1).alias("W"), F.count(F.lit(1)).alias("cnt"))
             .checkpoint())
    n, total_w = nodes.select(F.count(F.lit(1)), F.sum("W")).first()
    if not n:
        m.unpersist()
        return nodes.select("tag", F.lit(0.0).alias("score"))
    walk = F.col("W") / F.lit(total_w) if total_w else F.lit(0.0)
    ranks = nodes.select("tag", "W", "cnt",
                         (F.lit((1 - damping) / n) + F.lit(damping) * walk
                          + (F.lit(damping / n) if not total_w else F.lit(0.0))).alias("r"))
    bound = relative_error * (1 - damping) / n * (1 - damping) / damping
    ranks = ranks.checkpoint()
    dangling = ranks.where(F.col("W") == 0).select(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    step = 0
    while True:
        x = ranks.withColumn("x", F.when(F.col("W") > 0, F.col("r") / F.col("W")).otherwise(F.lit(0.0)))
        post_sum = m.join(x.select("tag", "x"), "tag").groupBy("seq").agg(F.sum("x").alias("X"))
        through = m.select("seq", "tag").join(post_sum, "seq").groupBy("tag").agg(F.sum("X").alias("S"))
        step += 1
        seen = Observation(f"rank-step-{step}")
        new = (x.join(through, "tag", "left")
               .select("tag", "W", "cnt", "r",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("S", F.lit(0.0)) - F.col("cnt") * F.col("x")
                                            + F.lit(dangling / n))).alias("r_new"))
               .observe(seen, F.sum(F.abs(F.col("r_new") - F.col("r"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("W") == 0, F.col("r_new"))), F.lit(0.0)).alias("dangling"))
               .checkpoint())
        delta, dangling = seen.get["delta"], seen.get["dangling"]
        ranks = new.select("tag", "W", "cnt", F.col("r_new").alias("r"))
        if delta <= bound:
            break
    m.unpersist()
    return ranks.select("tag", F.col("r").alias("score"))
