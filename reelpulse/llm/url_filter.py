"""Allow or block web addresses: by rules where one fits, by boosted trees elsewhere."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled addresses that the trees learn from at most, those with the lowest hashes.
FIT_ROWS = 20_000
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "hyphens", "labels", "suffix_blocked", "suffix_seen"]


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for null addresses and without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)).withColumn("path", part(2))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits host and path; both null if none does.

    A rule such as `example.net/en/` fits its host and all subdomains where the path starts with
    the rule's path. Of equally long rules the alphabetically first wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda x: (-len(x[0]), x[0]), reverse=True):
        host, slash, rest = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_lexical_features(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add the features that the address itself gives; null addresses count as empty."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda letter: (F.length("u") - F.length(F.replace(F.col("u"), letter, F.lit("")))) / F.col("length")
    letters = F.array_distinct(F.split("u", ""))
    entropy = F.aggregate(F.filter(letters, lambda x: x != ""), F.lit(0.0), lambda total, x: total - share(x) * F.log2(share(x)))
    return (
        pages.withColumn("u", url)
        .withColumn("length", length)
        .withColumn("depth", F.regexp_count("path", F.lit("/[^/]")).cast("double"))
        .withColumn("digit_share", F.regexp_count("u", F.lit("[0-9]")) / F.col("length"))
        .withColumn("entropy", entropy)
        .withColumn("parameters", F.regexp_count("u", F.lit("[?&][^=&#]+=")).cast("double"))
        .withColumn("hyphens", F.regexp_count("host", F.lit("-")).cast("double"))
        .withColumn("labels", F.regexp_count("host", F.lit(r"\.")).cast("double"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .drop("u")
    )


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, url_column: str = "url", fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add host, path, rule, verdict and block_score to every page.

    verdict is that of the longest fitting rule, else the trees': `block` if block_score reaches
    0.5. The trees learn from `labelled` (address column, verdict), by default from the pages that a
    rule decides. Their suffix statistics are the smoothed share of blocked addresses and the number
    of addresses per last host label, over all labelled addresses. If the labelled addresses have only one verdict it holds for
    all other pages, and without any labelled address those are allowed. All columns and rows are
    kept; columns of the same names are replaced.
    """
    found = with_host_and_path(pages.drop("host", "path", "rule", "verdict", "block_score"), url_column)
    rule, decision = fitting_rule(rules)
    found = found.withColumn("rule", rule).withColumn("_ruled", decision)
    if labelled is None:
        known = found.where(F.col("_ruled").isNotNull()).select(F.col(url_column).alias("url"), "host", "path", F.col("_ruled").alias("verdict"))
    else:
        known = with_host_and_path(labelled.select(F.col(url_column).alias("url"), "verdict"))
    known = known.withColumn("label", (F.col("verdict") == "block").cast("double"))
    by_suffix = known.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
    suffixes = by_suffix.agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_seen"))
    known = with_lexical_features(known.orderBy(F.xxhash64("url"), "url").limit(fit_rows)).persist()
    seen = {x["label"]: x["count"] for x in known.groupBy("label").count().collect()}
    if len(seen) < 2:
        return found.withColumn("verdict", F.coalesce("_ruled", F.lit("block" if 1.0 in seen else "allow"))).withColumn("block_score", F.lit(float(1.0 in seen))).drop("_ruled")

    with_suffixes = lambda rows: rows.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
    named = lambda rows: rows.withColumnsRenamed({name: f"_{name}" for name in FEATURES})
    trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", maxDepth=4, maxIter=10, seed=0)
    model = trees.fit(assembler.transform(named(with_suffixes(known))).select("_features", "label"))
    known.unpersist()

    # Only the address goes through the trees; the page's own columns stay beside it.
    own = F.struct(*[found[name] for name in found.columns]).alias("_page")
    lexical = named(with_suffixes(with_lexical_features(found.select(F.col(url_column).alias("url"), "host", "path", own))))
    model = model.setRawPredictionCol("_raw").setProbabilityCol("_chances")
    scored = model.transform(assembler.transform(lexical)).select("_page.*", vector_to_array("_chances")[1].alias("block_score"))
    decided = F.coalesce("_ruled", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("verdict", decided).drop("_ruled")
