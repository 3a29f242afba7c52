"""Exact rank statistics without pulling a group into one task.

``running_totals`` counts, for each distinct score of a group, the rows with
lower scores.  It works in two levels, so no window ever holds more than one
score bucket of one group:

* each distinct score falls in one of ``buckets`` buckets between quantiles of
  its group's distinct scores, so an outlier does not crowd the others into
  one; the counts per bucket get a cumulative offset over at most ``buckets``
  rows per group;
* within a (group, bucket), a window adds the counts of lower scores.

``exact_auc`` (the Mann-Whitney statistic, ties in score count one half) and
``largest_gap`` (the Kolmogorov-Smirnov distance) are sums over these totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import scratch_root


def running_totals(per_score: DataFrame, groups: Sequence[str], score: str, counts: Sequence[str], buckets: int = 256) -> DataFrame:
    """``per_score`` (one row for each group and distinct score) with ``<count>_below`` for each of ``counts``."""
    g = list(groups)
    # Quantiles are approximate and can differ between two computations, so they are stored once.
    scratch_root(per_score.sparkSession)
    edges = per_score.groupBy(*g).agg(
        F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 10 * buckets).alias("_edges")).checkpoint()
    bucket = F.coalesce(F.size(F.filter("_edges", lambda edge: edge <= F.col(score))), F.lit(0))
    scored = per_score.join(edges, g).withColumn("_bucket", bucket).drop("_edges")
    lower_buckets = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lower_scores = Window.partitionBy(*g, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda count, window: F.coalesce(F.sum(count).over(window), F.lit(0))
    offsets = scored.groupBy(*g, "_bucket").agg(*(F.sum(c).alias(c) for c in counts)).select(
        *g, "_bucket", *(before(c, lower_buckets).alias(f"_offset_{c}") for c in counts))
    return scored.join(offsets, [*g, "_bucket"]).select(
        *per_score.columns, *((F.col(f"_offset_{c}") + before(c, lower_scores)).alias(f"{c}_below") for c in counts))


def exact_auc(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    label: str,
    buckets: int = 256,
) -> DataFrame:
    """Per group: positives, negatives and exact AUC (null without both classes).

    ``label`` is 1 for a positive and 0 for a negative row; ``score`` may be
    any double (values outside 0..1 are used as they are).
    """
    g = list(groups)
    per_score = df.groupBy(*g, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    # Twice the Mann-Whitney U: a positive beats each lower negative (2) and ties each equal one (1).
    sums = running_totals(per_score, g, score, ["_neg"], buckets).groupBy(*g).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (2 * F.col("_neg_below") + F.col("_neg"))).alias("_u2"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return sums.select(*g, "positives", "negatives", F.when(pairs > 0, F.col("_u2") / (2 * pairs)).alias("auc"))


def largest_gap(df: DataFrame, groups: Sequence[str], value: str, second: str, buckets: int = 256) -> DataFrame:
    """Per group, the greatest difference between the shares of two samples that are at most x, over all x.

    ``second`` says which of the two samples a row belongs to.  The distance is
    null where a sample has no value; rows without a value don't count.
    """
    g = list(groups)
    per_value = df.filter(F.col(value).isNotNull()).groupBy(*g, value).agg(
        F.count_if(~F.col(second)).alias("_a"), F.count_if(F.col(second)).alias("_b"))
    sizes = per_value.groupBy(*g).agg(F.sum("_a").alias("_all_a"), F.sum("_b").alias("_all_b"))
    share = lambda k: F.try_divide(F.col(f"_{k}_below") + F.col(f"_{k}"), F.col(f"_all_{k}"))
    return running_totals(per_value, g, value, ["_a", "_b"], buckets).join(sizes, g).groupBy(*g).agg(
        F.max(F.abs(share("a") - share("b"))).alias("distance"))
