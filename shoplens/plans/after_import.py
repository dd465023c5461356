"""What an import changes in the metrics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.contracts import PERIOD_END, PERIOD_START
from shoplens.plans.ingest import UploadImport, publish_run
from shoplens.plans.sales import SALES_TABLES, compute_sales_metrics
from shoplens.session import work_path
from shoplens.sources.store import Store

IMPORTED = ("order_info", "payment_info")


def sales_metrics_after_import(
    spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END, imports: str | None = None
) -> DataFrame:
    """Import the new order and payment uploads; the period's sales metrics before and after.

    ``imports`` is the folder that the batches go to (by default a new one).  Uploads already
    imported there are not imported again.
    """
    imports = imports or work_path(spark, "imports", uuid.uuid4().hex)
    store = Store(spark, root, imports)
    publish_run(UploadImport(spark, store.raw("upload_rows"), store), imports, IMPORTED)
    before, after = (
        compute_sales_metrics(spark, s.tables(SALES_TABLES), start, end).select("metric", "value")
        for s in (Store(spark, root), Store(spark, root, imports))
    )
    return before.withColumnRenamed("value", "before_import").join(
        after.withColumnRenamed("value", "after_import"), "metric"
    )
