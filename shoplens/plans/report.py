"""The period analysis report, assembled from the metric jobs as data.

Every part of the report is a DataFrame: metric rows of the four domains, the GMV
baselines, valuable anomalies, section availability, data-quality warnings, the four
recommendation rules and the key findings.  The full report is their union in one long
table, computed without collecting anything to the driver.  Each metric declares the columns it
needs.  Where a table or column is missing, the metrics that need it keep their rows with a
``missing_<name>`` reason, the others are computed all the same, and the missing dependencies
are read back from those reasons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import (
    PERIOD_END,
    PERIOD_START,
    REPORT_CHANNELS,
    STORED_TABLES,
    TIME_COLUMNS,
    MetricConfig,
    column_type,
)
from shoplens.functions.columns import METRIC_VALUE
from shoplens.functions.metrics import METRIC_SCHEMA
from shoplens.operators.windows import check_period, fmt
from shoplens.plans import ads, anomaly, compare, products, sales, users
from shoplens.sources.store import Store, Tables

Needs = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class MetricJob:
    """A job that computes several metrics, and the (table, column) pairs that each of them needs.

    ``refines`` lists columns that only make the metrics finer: without them the job treats their values as blank.
    """

    build: Callable[[Tables, object, object], DataFrame]
    needs: dict[str, Needs]
    refines: Needs = ()

    def rows(self, spark: SparkSession, tables: Tables, start, end) -> DataFrame:
        """Metric rows; a metric without one of its inputs is unavailable, the others are computed."""
        reasons = {metric: missing_input(tables, needs) for metric, needs in self.needs.items()}
        lacking = [(metric, None, False, reason) for metric, reason in reasons.items() if reason]
        rows = spark.createDataFrame(lacking, METRIC_SCHEMA)
        if len(lacking) == len(reasons):
            return rows
        inputs = {pair for needs in self.needs.values() for pair in needs} | set(self.refines)
        computed = self.build(with_blank_inputs(spark, tables, inputs), start, end)
        present = [metric for metric, reason in reasons.items() if not reason]
        return rows.unionByName(computed.where(F.col("metric").isin(present)))


def missing_input(tables: Tables, needs: Needs) -> str | None:
    """``missing_<table>`` or ``missing_<column>`` for the first input that the tables lack."""
    for table, column in needs:
        if table not in tables:
            return f"missing_{table}"
        if column not in tables[table].columns:
            return f"missing_{column}"
    return None


def with_blank_inputs(spark: SparkSession, tables: Tables, inputs: Iterable[tuple[str, str]]) -> dict[str, DataFrame]:
    """The tables with every absent input column as null, and absent tables empty."""
    filled = dict(tables)
    for table, column in sorted(inputs):
        if table not in filled:
            filled[table] = spark.createDataFrame([], "_none string")
        if column not in filled[table].columns:
            filled[table] = filled[table].withColumn(column, F.lit(None).cast(column_type(column)))
    return filled


VISIT_TIME, VISITOR = ("traffic_visit", "visited_at"), ("traffic_visit", "user_id")
ORDERING: Needs = (("order_info", "order_time"), ("order_info", "user_id"))
PAYING: Needs = (
    ("payment_info", "paid_at"), ("payment_info", "payment_status"), ("payment_info", "order_id"),
    ("order_info", "order_id"), *ORDERING,
)
AD_DAY, AD_COST = ("ads_info", "ad_date"), ("ads_info", "cost")
ATTRIBUTED: Needs = (
    AD_DAY, AD_COST, ("ads_info", "ad_id"), ("ad_attribution", "ad_id"), ("ad_attribution", "attributed_at"),
    ("ad_attribution", "attribution_amount"),
)
DEVICE, ATTRIBUTION_TYPE = ("traffic_visit", "device_id"), ("ad_attribution", "attribution_type")

USER_JOBS = (
    MetricJob(
        users.compute_traffic_metrics,
        {"pv": (VISIT_TIME,)} | dict.fromkeys(("uv", "new_visitors", "old_visitors"), (VISIT_TIME, VISITOR)),
        refines=(DEVICE,),
    ),
    MetricJob(
        users.compute_conversion_metrics,
        {"order_conversion": (VISIT_TIME, VISITOR, *ORDERING), "payment_conversion": PAYING,
         "overall_conversion": (VISIT_TIME, VISITOR, *PAYING)},
        refines=(DEVICE,),
    ),
    MetricJob(
        users.compute_cart_rate,
        {"cart_rate": (VISIT_TIME, VISITOR, ("behavior_info", "occurred_at"), ("behavior_info", "event_type"))},
        refines=(DEVICE, ("traffic_visit", "visit_id"), ("behavior_info", "visit_id"), ("behavior_info", "user_id")),
    ),
    MetricJob(users.compute_customer_metrics, {"repeat_rate": PAYING, "new_customer_share": PAYING}),
)
AD_JOBS = (
    MetricJob(
        ads.compute_ad_metrics,
        {"spend": (AD_DAY, AD_COST), "ctr": (AD_DAY, ("ads_info", "clicks"), ("ads_info", "impressions")),
         "cpm": (AD_DAY, AD_COST, ("ads_info", "impressions")), "cpc": (AD_DAY, AD_COST, ("ads_info", "clicks")),
         "direct_roi": ATTRIBUTED, "indirect_roi": ATTRIBUTED},
        refines=(ATTRIBUTION_TYPE,),
    ),
    MetricJob(ads.compute_roi_lookback, {"roi_7d": ATTRIBUTED}, refines=(ATTRIBUTION_TYPE,)),
)


def all_metric_rows(spark: SparkSession, tables: Tables, start, end) -> DataFrame:
    """(domain, metric, value, available, reason) of every report metric, whatever tables and columns there are."""
    parts = [sales.compute_sales_metrics(spark, tables, start, end).withColumn("domain", F.lit("sales"))]
    for domain, jobs in (("users", USER_JOBS), ("ads", AD_JOBS)):
        parts += [job.rows(spark, tables, start, end).withColumn("domain", F.lit(domain)) for job in jobs]
    return reduce(DataFrame.unionByName, parts).select("domain", "metric", "value", "available", "reason")


def missing_dependencies(metric_rows: DataFrame) -> DataFrame:
    """Tables and columns whose absence disabled some metric (reason ``missing_<name>``)."""
    return (
        metric_rows.where(F.col("reason").startswith("missing_"))
        .select(F.regexp_replace("reason", "^missing_", "").alias("dependency"))
        .distinct()
    )


def _ranking_available(tables: Tables) -> bool:
    return all(t in tables for t in ("payment_info", "order_item"))


def availability(spark: SparkSession, tables: Tables, start, end, metrics: DataFrame | None = None) -> DataFrame:
    """Which report sections can be drawn: sales, traffic, ads, product ranking."""
    metrics = metrics if metrics is not None else all_metric_rows(spark, tables, start, end)
    flags = metrics.agg(
        F.max(F.when(F.col("domain") == "sales", F.col("available"))).alias("sales_overview"),
        F.max(F.when(F.col("metric") == "uv", F.col("available"))).alias("traffic_overview"),
        F.max(F.when(F.col("metric") == "spend", F.col("available"))).alias("ad_efficiency"),
    )
    if _ranking_available(tables):
        # The quantity ranking needs only its inputs; it is available whenever they exist.
        ranking = F.lit(True)
    else:
        ranking = F.lit(False)
    charts = flags.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("chart"), F.coalesce(col, F.lit(False)).alias("available"))
        for name, col in (
            ("sales_overview", F.col("sales_overview")),
            ("traffic_overview", F.col("traffic_overview")),
            ("ad_efficiency", F.col("ad_efficiency")),
            ("product_ranking", ranking),
        )
    ])))
    return charts.withColumn("cancelled", ~F.col("available"))


def recommendations(spark: SparkSession, tables: Tables, start, end,
                    config: MetricConfig = MetricConfig(), metrics: DataFrame | None = None) -> DataFrame:
    """The four recommendation rules and whether each fires."""
    metrics = metrics if metrics is not None else all_metric_rows(spark, tables, start, end)
    metrics = metrics.where(F.col("available"))
    values = metrics.agg(
        F.max(F.when(F.col("metric") == "net_sales", F.col("value"))).alias("net_sales"),
        F.max(F.when(F.col("metric") == "cart_rate", F.col("value"))).alias("cart_rate"),
        F.max(F.when(F.col("metric") == "direct_roi", F.col("value"))).alias("direct_roi"),
    )
    if "order_info" in tables:
        anomalies = anomaly.compute_valuable_anomalies(spark, tables, start, end, config).agg(
            F.count(F.lit(1)).alias("anomalies")
        )
    else:
        anomalies = spark.createDataFrame([(0,)], "anomalies bigint")
    row = values.unionByName(anomalies, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("net_sales", "cart_rate", "direct_roi", "anomalies")]
    )
    rules = [
        ("zero_net_sales", F.col("net_sales") == 0),
        ("low_cart_rate", F.col("cart_rate") < F.lit(config.low_cart_rate)),
        ("low_direct_roi", F.col("direct_roi") < F.lit(config.low_direct_roi)),
        ("gmv_anomaly", F.col("anomalies") > 0),
    ]
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.coalesce(cond, F.lit(False)).alias("fired")) for name, cond in rules
    ])))


def findings(spark: SparkSession, tables: Tables, start, end, metrics: DataFrame | None = None) -> DataFrame:
    """Key findings as rows: gmv, net_sales, day_change, top_uv_channel, top_revenue_product."""
    schema = "finding string, subject string, value decimal(38,4)"
    parts = []
    sales_rows = (
        metrics.where(F.col("domain") == "sales") if metrics is not None
        else sales.compute_sales_metrics(spark, tables, start, end)
    )
    money = sales_rows.where(
        F.col("metric").isin("gmv", "net_sales") & F.col("available")
    ).select(F.col("metric").alias("finding"), F.lit(None).cast("string").alias("subject"), "value")
    parts.append(money)
    if "order_info" in tables:
        day = compare.compute_gmv_comparisons(spark, tables, start, end).where(
            (F.col("baseline") == "day") & F.col("available")
        ).select(F.lit("day_change").alias("finding"), F.col("level").alias("subject"),
                 F.col("change").cast(METRIC_VALUE).alias("value"))
        parts.append(day)
    if "traffic_visit" in tables:
        order = F.create_map(*[x for i, c in enumerate(REPORT_CHANNELS) for x in (F.lit(c), F.lit(i))])
        top = users.compute_channel_traffic(tables, start, end).where(F.col("uv") > 0).agg(
            F.min(F.struct((-F.col("uv")).alias("neg_uv"), order[F.col("channel")].alias("pos"),
                           F.col("channel"), F.col("uv"))).alias("top")
        ).where(F.col("top").isNotNull()).select(
            F.lit("top_uv_channel").alias("finding"), F.col("top.channel").alias("subject"),
            F.col("top.uv").cast(METRIC_VALUE).alias("value"),
        )
        parts.append(top)
    if _ranking_available(tables):
        product = products.compute_top_products_revenue(tables, start, end, 1).select(
            F.lit("top_revenue_product").alias("finding"), F.col("product_id").alias("subject"),
            F.col("revenue").cast(METRIC_VALUE).alias("value"),
        )
        parts.append(product)
    result = spark.createDataFrame([], schema)
    for p in parts:
        result = result.unionByName(p)
    return result


def quality_warnings(spark: SparkSession, tables: Tables, start, end, history_days: int = 365) -> DataFrame:
    """Data-quality warnings per domain; no domain overwrites another."""
    s, e = check_period(start, end)
    parts = [spark.createDataFrame([], "domain string, warning string, value string")]
    if "traffic_visit" in tables:
        parts.append(users.compute_unknown_traffic_channels(tables, start, end).select(
            F.lit("traffic").alias("domain"), F.lit("unknown_channels").alias("warning"), "value"))
    if "ads_info" in tables and "ad_attribution" in tables:
        parts.append(ads.compute_unknown_ad_values(tables, start, end).select(
            F.lit("ads").alias("domain"),
            F.when(F.col("kind") == "channel", F.lit("unknown_channels"))
            .otherwise(F.lit("unknown_attribution_types")).alias("warning"),
            "value"))
    if "payment_info" in tables:
        payments = tables["payment_info"]
        parts.append(users.unknown_status_values(payments, fmt(s), fmt(e)).select(
            F.lit("products").alias("domain"), F.lit("unknown_payment_statuses").alias("warning"), "value"))
        parts.append(users.unknown_status_values(payments, fmt(s - timedelta(days=history_days)), fmt(s)).select(
            F.lit("users").alias("domain"), F.lit("unknown_history_statuses").alias("warning"), "value"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def analysis_report_rows(spark: SparkSession, tables: Tables, start, end,
                         config: MetricConfig = MetricConfig()) -> DataFrame:
    """The whole report as one long table: section, item, subject, value, flag, note."""
    schema = "section string, item string, subject string, value decimal(38,4), flag boolean, note string"
    parts = [spark.createDataFrame([], schema)]
    metrics = all_metric_rows(spark, tables, start, end).cache()
    parts.append(metrics.select(F.concat(F.lit("metric:"), F.col("domain")).alias("section"),
                                F.col("metric").alias("item"), F.lit(None).cast("string").alias("subject"),
                                "value", F.col("available").alias("flag"), F.col("reason").alias("note")))
    if _ranking_available(tables):
        for name, ranking, value in (
            ("top_products_quantity", products.compute_top_products_quantity(tables, start, end), "quantity"),
            ("top_products_revenue", products.compute_top_products_revenue(tables, start, end), "revenue"),
        ):
            parts.append(ranking.select(F.lit("ranking").alias("section"), F.lit(name).alias("item"),
                                        F.col("product_id").alias("subject"),
                                        F.col(value).cast(METRIC_VALUE).alias("value"),
                                        F.lit(True).alias("flag"), F.col("rank").cast("string").alias("note")))
    if "order_info" in tables:
        parts.append(compare.compute_gmv_comparisons(spark, tables, start, end, config).select(
            F.lit("baseline").alias("section"), F.lit("gmv").alias("item"), F.col("baseline").alias("subject"),
            F.col("change").alias("value"), F.col("available").alias("flag"),
            F.coalesce(F.col("level"), F.col("reason")).alias("note")))
        parts.append(anomaly.compute_valuable_anomalies(spark, tables, start, end, config).select(
            F.lit("anomaly").alias("section"), F.col("kind").alias("item"),
            F.coalesce(F.col("day").cast("string"), F.col("baseline")).alias("subject"),
            F.coalesce(F.col("gmv").cast(METRIC_VALUE), F.col("change")).alias("value"),
            F.lit(True).alias("flag"), F.col("evidences").alias("note")))
    parts.append(availability(spark, tables, start, end, metrics).select(
        F.lit("chart").alias("section"), F.col("chart").alias("item"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast(METRIC_VALUE).alias("value"), F.col("available").alias("flag"),
        F.lit(None).cast("string").alias("note")))
    parts.append(quality_warnings(spark, tables, start, end).select(
        F.lit("warning").alias("section"), F.col("warning").alias("item"), F.col("domain").alias("subject"),
        F.lit(None).cast(METRIC_VALUE).alias("value"), F.lit(True).alias("flag"), F.col("value").alias("note")))
    parts.append(recommendations(spark, tables, start, end, config, metrics).select(
        F.lit("recommendation").alias("section"), F.col("rule").alias("item"),
        F.lit(None).cast("string").alias("subject"), F.lit(None).cast(METRIC_VALUE).alias("value"),
        F.col("fired").alias("flag"), F.lit(None).cast("string").alias("note")))
    parts.append(findings(spark, tables, start, end, metrics).select(
        F.lit("finding").alias("section"), F.col("finding").alias("item"), "subject", "value",
        F.lit(True).alias("flag"), F.lit(None).cast("string").alias("note")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# -- jobs over a store folder ------------------------------------------------------------


HISTORY_DAYS = 365
LOOKAHEAD_DAYS = 8


def report_tables(spark: SparkSession, root: str, start, end, exclude=()) -> dict[str, DataFrame]:
    """The report's working set, read and deduplicated once.

    Every part of the report reads only the period, its 365-day history and the seven-day
    attribution lookahead (refunds: everything before the period end, since full refunds
    count whenever they happened).  Those rows of each copy-free committed table are
    materialised once with ``checkpoint``, so the dozen report parts read them instead of
    re-running the scan and the copy-collapsing aggregate each time.
    """
    s, e = check_period(start, end)
    # The day baseline reaches back by the length of the period, which may exceed a year.
    lower = fmt(min(s - timedelta(days=HISTORY_DAYS), s - (e - s)))
    upper = fmt(e + timedelta(days=LOOKAHEAD_DAYS))
    store = Store(spark, root)
    out = {}
    for name, df in store.tables(STORED_TABLES).items():
        if name in set(exclude):
            continue
        column = TIME_COLUMNS.get(name)
        if name == "refund_info":
            df = df.where(F.col(column) < F.lit(fmt(e)).cast("timestamp_ntz"))
        elif column is not None:
            df = df.where(
                (F.col(column) >= F.lit(lower).cast("timestamp_ntz")) & (F.col(column) < F.lit(upper).cast("timestamp_ntz"))
            )
        out[name] = df.checkpoint()
    return out


def analysis_report(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The period analysis report over the committed store, as one long table."""
    return analysis_report_rows(spark, report_tables(spark, root, start, end), start, end)


def report_missing_dependencies(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                                exclude=()) -> DataFrame:
    """Dependencies whose absence disabled report metrics (tables listed in ``exclude`` are left out)."""
    return missing_dependencies(all_metric_rows(spark, report_tables(spark, root, start, end, exclude), start, end))


def report_availability(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Which report sections can be drawn for the period."""
    return availability(spark, report_tables(spark, root, start, end), start, end)


def report_recommendations(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The four recommendation rules of the period and whether each fires."""
    return recommendations(spark, report_tables(spark, root, start, end), start, end)


def report_findings(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Key findings of the period as rows."""
    return findings(spark, report_tables(spark, root, start, end), start, end)


def report_quality_warnings(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Data-quality warnings per domain for the period."""
    return quality_warnings(spark, report_tables(spark, root, start, end), start, end)

