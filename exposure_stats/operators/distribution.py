"""Distribution of corrected readings on the log10 scale: log-normal fit, coverage, histogram,
fitted density and quantile-quantile pairs.

``x = ln(corrected) / ln(10)`` for every corrected eligible reading; every reading weighs the
same and repeats count. The fit is the maximum-likelihood normal law of ``x``: the mean and the
population standard deviation (dividing by n). Fits are one-pass aggregates; statistics that
need the fit (coverage, Q-Q pairs) join the one-row fit back, which is a broadcast of a single
row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats import schema as S
from exposure_stats.functions.math import log_base, normal_quantile
from exposure_stats.session import checkpoint_dir


def log_concentrations(corrected: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``x`` = base-10 log of ``corrected`` (a quotient of natural logs), plus ``keep`` columns."""
    return corrected.select(*keep, log_base(10.0, F.col("corrected")).alias("x"))


def lognormal_fit(logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``n``, ``mu``, ``sigma`` (population deviation) of ``x`` per ``by`` group."""
    return logs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mu"),
        F.stddev_pop("x").alias("sigma"),
    )


def one_sigma_coverage(logs: DataFrame, fit: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``by`` group: the fit's ``n``, ``mu``, ``sigma`` and ``within_one_sigma``, the number
    of ``x`` with ``mu - sigma <= x <= mu + sigma`` (both ends included).

    ``fit`` holds one row per group and is joined to the values; the fit's columns are
    carried through the same aggregate, so a summary built on this computes the fit once.
    """
    joined = logs.join(fit, list(by)) if by else logs.crossJoin(F.broadcast(fit))
    x, mu, sigma = F.col("x"), F.col("mu"), F.col("sigma")
    return joined.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("mu").alias("mu"),
        F.first("sigma").alias("sigma"),
        F.count_if(x.between(mu - sigma, mu + sigma)).alias("within_one_sigma"),
    )


def lognormal_summary(logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Fit, geometric mean and deviation, and one-sigma coverage per ``by`` group.

    Two passes over ``x``: the fit (one row per group), then the coverage count. The values are
    stored in the shared checkpoint folder first, so the rules run once. Without
    ``by`` there is always one row: empty input gives n 0, within_one_sigma 0 and null
    statistics.
    """
    checkpoint_dir(logs.sparkSession)
    logs = logs.checkpoint()
    summary = one_sigma_coverage(logs, lognormal_fit(logs, by), by)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    within = F.coalesce(F.col("within_one_sigma"), F.lit(0)).cast("long")
    return summary.select(
        *by,
        n.alias("n"),
        "mu",
        "sigma",
        F.pow(F.lit(10.0), F.col("mu")).alias("geometric_mean"),
        F.pow(F.lit(10.0), F.col("sigma")).alias("geometric_stddev"),
        within.alias("within_one_sigma"),
        F.try_divide(within.cast("double"), n.cast("double")).alias("coverage"),
    )


def histogram_bins(low: float, high: float, width_exp: int) -> tuple[float, int]:
    """Bin width ``2^k`` and bin count ``floor((high - low) / width)`` (a partial bin is dropped)."""
    if not -10 <= width_exp <= 2:
        raise ValueError("bin width exponent must lie in -10..2")
    if not high > low:
        raise ValueError("high must exceed low")
    width = 2.0**width_exp
    return width, int(math.floor((high - low) / width))


def bin_index(x, low: float, width: float):
    """Index of the half-open bin ``[low + i*w, low + (i+1)*w)`` holding ``x``.

    When ``low`` is a multiple of the (power-of-two) width, ``floor(x / w) - low / w`` is exact;
    otherwise the estimate is checked against the bin edges.
    """
    ratio = low / width
    if ratio == math.floor(ratio):
        return (F.floor(x / F.lit(width)) - F.lit(int(ratio))).cast("long")
    guess = F.floor((x - F.lit(low)) / F.lit(width)).cast("long")
    lower = F.lit(low) + guess * F.lit(width)
    return (
        F.when(x < lower, guess - 1)
        .when(x >= lower + F.lit(width), guess + 1)
        .otherwise(guess)
    )


def log_histogram(
    logs: DataFrame,
    low: float = S.HIST_LOW,
    high: float = S.HIST_HIGH,
    width_exp: int = S.HIST_WIDTH_EXP,
) -> DataFrame:
    """Counts of ``x`` per bin, every bin present (``bin``, ``lower``, ``upper``, ``readings``).

    Values outside ``[low, low + bins * width)`` fall in no bin.
    """
    width, bins = histogram_bins(low, high, width_exp)
    x = F.col("x")
    idx = bin_index(x, low, width)
    counts = (
        logs.where((x >= F.lit(low)) & (x < F.lit(low + bins * width)))
        .select(idx.alias("bin"))
        .where((F.col("bin") >= 0) & (F.col("bin") < bins))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    grid = logs.sparkSession.range(bins).select(F.col("id").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin").cast("int"),
        (F.lit(low) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(low) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
    )


def fitted_density(
    fit: DataFrame,
    low: float = S.HIST_LOW,
    high: float = S.HIST_HIGH,
    width_exp: int = S.HIST_WIDTH_EXP,
) -> DataFrame:
    """Normal density of the fit at each left bin edge (null when sigma is 0 or null)."""
    width, bins = histogram_bins(low, high, width_exp)
    grid = fit.sparkSession.range(bins).select(F.col("id").alias("bin"))
    x = F.lit(low) + F.col("bin") * F.lit(width)
    z = (x - F.col("mu")) / F.col("sigma")
    density = F.exp(-(z * z) / F.lit(2.0)) / (F.col("sigma") * F.lit(math.sqrt(2.0 * math.pi)))
    return grid.crossJoin(F.broadcast(fit.select("mu", "sigma"))).select(
        F.col("bin").cast("int"),
        x.alias("x"),
        F.when(F.col("sigma") > 0, density).cast("double").alias("density"),
    )


def ranked(values: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Rows of ``values`` with ``rank`` 1..n in ascending ``column`` order, without one-task sort.

    The data is range-partitioned on ``column`` plus a row tie-breaker, so rows sharing one
    hot value spread over several partitions, sorted within partitions, checkpointed to the
    shared folder so that partition contents stay fixed, and ranked as the partition's offset
    (a running sum over the per-partition counts, one row per partition) plus the position in
    the partition.
    """
    spark = values.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        values.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n_parts, F.col(column), F.col("_tie"))
        .sortWithinPartitions(column, "_tie")
        .drop("_tie")
        .checkpoint()
    )
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *values.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + position + F.lit(1)).cast("long").alias("rank"),
    )


def qq_normal_logs(logs: DataFrame) -> DataFrame:
    """Sorted ``x`` against the fitted normal law: ``rank``, ``sample_log``, ``normal_log``.

    ``normal_log = mu + sigma * quantile((rank - 0.5) / n)`` with the standard normal quantile.
    """
    ranks = ranked(logs.select("x"), "x")
    fit = lognormal_fit(ranks)
    p = (F.col("rank").cast("double") - F.lit(0.5)) / F.col("n").cast("double")
    return ranks.crossJoin(F.broadcast(fit)).select(
        "rank",
        F.col("x").alias("sample_log"),
        (F.col("mu") + F.col("sigma") * normal_quantile(p)).alias("normal_log"),
    )
