"""Bootstrap of the conversion uplift without resampling rows.

Resampling an arm of ``n`` sessions with replacement and counting purchases
gives a Binomial(n, x/n) count, so each replicate needs one binomial draw per
arm instead of ``n`` row draws.  Draws are exact inverse-CDF samples:

* the support ``k`` runs over ``x +/- (10 sigma + 10)`` (clipped to 0..n),
  which holds all but about 1e-23 of the mass; its log-probabilities are a
  running sum of ``ln((n - k + 1) / k * x / (n - x))``, normalised into a CDF;
* each (replicate, arm) gets a uniform from a 64-bit hash of
  ``(seed, replicate, arm)``, so results do not depend on partitioning;
* draws and CDF rows are sorted together per arm, and the number of CDF rows
  below a draw gives its count.

Each arm's window holds ``replicates + O(sqrt n)`` rows however large the
population; the population itself is scanned once, by the arm aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.experiments import arms

REPLICATES = 10000
SEED = 42
BINS = 50
_TWO_53 = float(2**53)


def _arm_rows(a: DataFrame) -> DataFrame:
    both = F.array(
        F.struct(F.lit("c").alias("arm"), F.col("nc").alias("n"), F.col("xc").alias("x")),
        F.struct(F.lit("v").alias("arm"), F.col("nv").alias("n"), F.col("xv").alias("x")),
    )
    return a.select(F.explode(both).alias("_a")).select("_a.*")


def binomial_cdf(arm_rows: DataFrame) -> DataFrame:
    """CDF rows (arm, k, cdf) of Binomial(n, x/n) over its effective support, per arm."""
    n, x = F.col("n"), F.col("x")
    degenerate = (x <= 0) | (x >= n)
    sigma = F.sqrt(x * (n - x) / F.nullif(n, F.lit(0)))
    lo = F.when(degenerate, x).otherwise(F.greatest(F.lit(0), F.floor(x - sigma * 10 - 10)))
    hi = F.when(degenerate, x).otherwise(F.least(n, F.ceil(x + sigma * 10 + 10)))
    support = arm_rows.where(n > 0).select(
        "arm", "n", "x", lo.cast("long").alias("lo"), F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias("k")
    )
    k = F.col("k")
    step = F.when(
        k > F.col("lo"),
        F.log((n - k + 1) / k) + F.log(x / F.nullif(n - x, F.lit(0))),
    ).otherwise(F.lit(0.0))
    ordered = Window.partitionBy("arm").orderBy("k")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("arm")
    logw = support.select("arm", "lo", "k", F.sum(step).over(running).alias("_lw"))
    weights = logw.select("arm", "lo", "k", F.exp(F.col("_lw") - F.max("_lw").over(whole)).alias("_w"))
    return weights.select(
        "arm", "lo", "k", (F.sum("_w").over(running) / F.sum("_w").over(whole)).alias("cdf")
    )


def uniform_draw(seed: int, replicate, arm) -> "F.Column":
    """A uniform in (0, 1) from a 64-bit hash of (seed, replicate, arm)."""
    bits = F.pmod(F.xxhash64(F.lit(seed), replicate, arm), F.lit(2**53))
    return (bits.cast("double") + 0.5) / _TWO_53


def bootstrap_uplift(pop: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """One row per replicate: resampled variant rate minus resampled control rate."""
    a = arms(pop)
    arm_rows = _arm_rows(a)
    cdf = binomial_cdf(arm_rows)
    draws = arm_rows.where(F.col("n") > 0).select(
        "arm", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(replicates - 1).cast("long"))).alias("replicate")
    ).select("arm", "replicate", uniform_draw(seed, F.col("replicate"), F.col("arm")).alias("value"))

    marks = cdf.select(
        "arm", F.col("cdf").alias("value"), F.lit(0).alias("is_draw"), F.lit(None).cast("long").alias("replicate"),
        "lo", "k",
    )
    samples = draws.select(
        "arm", "value", F.lit(1).alias("is_draw"), "replicate", F.lit(None).cast("long").alias("lo"),
        F.lit(None).cast("long").alias("k"),
    )
    # Draws sort before CDF rows of equal value: the count is min{k: cdf_k >= u}.
    ordered = Window.partitionBy("arm").orderBy(F.asc("value"), F.desc("is_draw")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("arm")
    merged = marks.unionByName(samples).select(
        "arm",
        "replicate",
        "is_draw",
        F.sum(1 - F.col("is_draw")).over(ordered).alias("_below"),
        F.min("lo").over(whole).alias("_lo"),
        F.max("k").over(whole).alias("_hi"),
    )
    counts = merged.where(F.col("is_draw") == 1).select(
        "arm", "replicate", F.least(F.col("_lo") + F.col("_below"), F.col("_hi")).alias("k_star")
    )
    with_n = counts.join(F.broadcast(arm_rows.select("arm", "n")), on="arm")
    rate = F.col("k_star") / F.col("n")
    per_rep = with_n.groupBy("replicate").agg(
        F.max(F.when(F.col("arm") == "v", rate)).alias("_rv"), F.max(F.when(F.col("arm") == "c", rate)).alias("_rc")
    )
    return per_rep.select("replicate", (F.col("_rv") - F.col("_rc")).alias("uplift"))


def bootstrap_summary(uplifts: DataFrame) -> DataFrame:
    """Mean, population std, median, 2.5/97.5 percentile interval and share above zero."""
    q = F.percentile("uplift", [0.5, 0.025, 0.975])
    s = uplifts.agg(
        F.avg("uplift").alias("mean"),
        F.stddev_pop("uplift").alias("std"),
        q.alias("_q"),
        F.avg(F.when(F.col("uplift") > 0, 1.0).otherwise(0.0)).alias("prob_positive"),
    )
    return s.select(
        "mean", "std", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("ci_lower"),
        F.col("_q")[2].alias("ci_upper"), "prob_positive",
    )


def uplift_histogram(uplifts: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins from the smallest to the largest uplift; the last bin is closed.

    The uplift table has one row per replicate (a parameter, not data), so a
    single-partition window for its range is small.
    """
    everything = Window.partitionBy()
    lo0, hi0 = F.min("uplift").over(everything), F.max("uplift").over(everything)
    ranged = uplifts.select(
        "uplift",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("_lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("_hi"),
    ).withColumn("_width", (F.col("_hi") - F.col("_lo")) / bins)
    binned = ranged.select(
        "_lo", "_width",
        F.least(F.floor((F.col("uplift") - F.col("_lo")) / F.col("_width")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("frequency"), F.first("_lo").alias("_lo"), F.first("_width").alias("_width")
    )
    edges = counts.agg(F.first("_lo").alias("_lo"), F.first("_width").alias("_width")).select(
        "_lo", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    full = edges.join(counts.select("bin", "frequency"), on="bin", how="left")
    return full.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("upper"),
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
    )


def risk_level(summary: DataFrame) -> DataFrame:
    """Ship-risk label from the bootstrap interval: LOW above 0, MEDIUM above -0.01, else HIGH."""
    label = F.when(F.col("ci_lower") > 0, "LOW").when(F.col("ci_lower") > -0.01, "MEDIUM").when(
        F.col("ci_lower").isNotNull(), "HIGH"
    )
    return summary.select(
        F.col("ci_lower").alias("worst_case"), F.col("ci_upper").alias("best_case"), label.alias("risk_level")
    )
