"""Records of commerce platforms, read from the pages that a connector fetched.

A platform hands out the records of an account and resource (orders, payments, refunds) page by page:
each page names the cursor that asks for the next.  What was fetched is not one clean chain.  A page
may have been fetched again, with newer statuses; it may repeat the last record of the page before; pages of an
abandoned sync lie about; and a page may be missing.

``reachable_pages`` follows all chains at once from their first pages.  Every turn doubles how far a pointer
leads, so a chain of a million pages takes some twenty joins.  Of pages with the same cursor the one fetched last
counts.  ``missing_pages`` lists the cursors that a chain leads to but no page answers: there a pull has to go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import in_period
from shoplens.operators.windows import check_period, fmt
from shoplens.session import work_path
from shoplens.sources.store import Store

CHAIN = ["account_id", "resource"]
RESOURCES = ("orders", "payments", "refunds")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per chain and cursor (null on the first page) the page fetched last, without its rows."""
    return pages.groupBy(*CHAIN, F.struct("cursor").alias("at")).agg(
        F.max(F.struct("page_id", "next_cursor")).alias("page")
    ).select(*CHAIN, "at", "page.page_id", F.when(F.col("page.next_cursor").isNotNull(), F.struct(
        F.col("page.next_cursor").alias("cursor"))).alias("next"))


def reached_places(latest: DataFrame) -> DataFrame:
    """(chain, at) of every cursor that a chain leads to from its first page, with or without a page there."""
    reached = latest.where("at.cursor is null").select(*CHAIN, "at").checkpoint()
    leads = latest.where("next is not null").select(*CHAIN, "at", "next").checkpoint()
    known = reached.count()
    while True:
        found = reached.join(leads, [*CHAIN, "at"]).select(*CHAIN, F.col("next").alias("at"))
        reached = reached.unionByName(found).distinct().checkpoint()
        count = reached.count()
        if count == known:
            return reached
        known = count
        further = leads.select(*CHAIN, F.col("at").alias("next"), F.col("next").alias("after"))
        leads = leads.join(further, [*CHAIN, "next"]).select(*CHAIN, "at", F.col("after").alias("next")).checkpoint()


def platform_records(pages: DataFrame, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Records of all reachable pages, each once, and the cursors at which a page is missing.

    A record that several pages hold is taken from the page fetched last; records without an id
    all count.  With a period, only records with ``start <= occurred_at < end`` are returned.
    """
    latest = latest_pages(pages).checkpoint()
    reached = reached_places(latest)
    missing = reached.join(latest, [*CHAIN, "at"], "left_anti").select(*CHAIN, F.col("at.cursor").alias("cursor"))
    rows = (
        pages.join(latest.join(reached, [*CHAIN, "at"], "left_semi").select("page_id"), "page_id", "left_semi")
        .select(*CHAIN, "page_id", F.posexplode("rows").alias("position", "record"))
        .where("record is not null")
    )
    nameless = F.when(F.col("record.record_id").isNull(), F.struct("page_id", "position"))
    records = (
        rows.groupBy(*CHAIN, F.col("record.record_id").alias("record_id"), nameless.alias("_place"))
        .agg(F.max_by("record", F.struct("page_id", "position")).alias("record"), F.max("page_id").alias("page_id"))
        .select(*CHAIN, "record.*", "page_id")
    )
    if start is not None:
        s, e = check_period(start, end)
        records = records.where(in_period("occurred_at", fmt(s), fmt(e)))
    return records, missing


def platform_page_pull(spark: SparkSession, root: str, start=None, end=None, landing: str | None = None) -> DataFrame:
    """Pull the records of all accounts from the fetched pages and land them.

    ``landing`` (by default a new folder) gets the tables ``platform_record`` and ``missing_page``.
    """
    landing = landing or work_path(spark, "platform", uuid.uuid4().hex)
    records, missing = platform_records(Store(spark, root).raw("platform_page"), start, end)
    records.write.mode("overwrite").parquet(f"{landing}/platform_record.parquet")
    missing.write.mode("overwrite").parquet(f"{landing}/missing_page.parquet")
    return spark.read.parquet(f"{landing}/platform_record.parquet")
