"""Daily GMV anomalies: interquartile and three-sigma outliers of the daily series.

The daily series is aggregated from the fact table in a distributed job; its length is
bounded by the number of days in the range (a parameter), so the statistics over it are
taken with an unpartitioned window over at most that many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.contracts import MetricConfig, PERIOD_END, PERIOD_START
from shoplens.functions.columns import METRIC_VALUE, MONEY
from shoplens.plans.compare import compute_gmv_comparisons
from shoplens.plans.sales import daily_gmv
from shoplens.sources.store import Store, Tables

ANOMALY_START, ANOMALY_END = "2026-01-01", "2026-07-01"


def series_anomalies(series: DataFrame, value: str = "gmv", config: MetricConfig = MetricConfig()) -> DataFrame:
    """Rows of a (day, value) series outside the IQR or three-sigma bounds.

    Needs at least ``min_series_points`` non-null values; quartiles are linearly
    interpolated, the standard deviation is the sample one, comparisons are strict.
    """
    values = series.where(F.col(value).isNotNull())
    whole = Window.partitionBy()
    x = F.col(value).cast("double")
    stats = values.select(
        "*",
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.percentile(x, F.lit(0.25)).over(whole).alias("_q1"),
        F.percentile(x, F.lit(0.75)).over(whole).alias("_q3"),
        F.avg(x).over(whole).alias("_mean"),
        F.stddev_samp(x).over(whole).alias("_sd"),
    )
    iqr = F.col("_q3") - F.col("_q1")
    k = F.lit(config.iqr_multiplier)
    s = F.lit(config.sigma_multiplier)
    outside_iqr = (x < F.col("_q1") - k * iqr) | (x > F.col("_q3") + k * iqr)
    outside_sigma = (x < F.col("_mean") - s * F.col("_sd")) | (x > F.col("_mean") + s * F.col("_sd"))
    evidences = F.array_compact(F.array(
        F.when(outside_iqr, F.lit("iqr")), F.when(outside_sigma, F.lit("three_sigma"))
    ))
    flagged = stats.where(F.col("_n") >= config.min_series_points).withColumn("_ev", evidences)
    return flagged.where(F.size("_ev") > 0).select(
        *[c for c in series.columns],
        F.array_join("_ev", ",").alias("evidences"),
        (F.size("_ev") == 2).alias("valuable"),
    )


def compute_gmv_anomalies(tables: Tables, start, end, fill_missing_days: bool = False,
                          config: MetricConfig = MetricConfig()) -> DataFrame:
    series = daily_gmv(tables["order_info"], start, end, dense=fill_missing_days)
    return series_anomalies(series, "gmv", config).select(
        "day", F.col("gmv").cast(MONEY).alias("gmv"), "evidences", "valuable"
    )


def compute_valuable_anomalies(spark: SparkSession, tables: Tables, start, end,
                               config: MetricConfig = MetricConfig()) -> DataFrame:
    series = compute_gmv_anomalies(tables, start, end, config=config).where("valuable").select(
        F.lit("gmv").alias("metric"), F.lit("series").alias("kind"), "day", "gmv",
        F.lit(None).cast("string").alias("baseline"), F.lit(None).cast(METRIC_VALUE).alias("change"),
        "evidences",
    )
    severe = compute_gmv_comparisons(spark, tables, start, end, config).where(
        F.col("available") & (F.col("level") == "severe")
    ).select(
        F.lit("gmv").alias("metric"), F.lit("comparison").alias("kind"),
        F.lit(None).cast("date").alias("day"), F.lit(None).cast(MONEY).alias("gmv"),
        "baseline", F.col("change").cast(METRIC_VALUE).alias("change"),
        F.lit("severe_change").alias("evidences"),
    )
    return series.unionByName(severe)


# -- jobs over a store folder ------------------------------------------------------------


def gmv_anomalies(spark: SparkSession, root: str, start=ANOMALY_START, end=ANOMALY_END,
                  fill_missing_days: bool = False) -> DataFrame:
    """Days whose GMV lies outside the IQR or three-sigma bounds of the daily series."""
    return compute_gmv_anomalies(Store(spark, root).tables(["order_info"]), start, end, fill_missing_days)


def valuable_anomalies(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Daily outliers with both evidences plus every severe period-over-period GMV change."""
    return compute_valuable_anomalies(spark, Store(spark, root).tables(["order_info"]), start, end)
