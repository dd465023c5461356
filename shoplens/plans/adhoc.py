"""Read-only ad-hoc SQL over the canonical tables, and landed-file identity.

Ad-hoc questions run in a fresh session that holds only the committed canonical tables as
temporary views (other sessions' views are invisible, and SQL on file paths is switched
off), accept a single SELECT / WITH statement and are capped with an outer ``limit``.

File identity reads landed files with the ``binaryFile`` source: SHA-256 and byte size per
file, and whether it is above the upload size limit, without a driver-side loop.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import STORED_TABLES
from shoplens.sources.store import Store

MAX_ROWS = 1000
MAX_FILE_BYTES = 100 * 1024 * 1024
READ_ONLY = re.compile(r"^\s*\(*\s*(select|with)\b", re.IGNORECASE)
#: Functions that call any Java method, and so could write.
CALLS_JAVA = re.compile(r"\b(reflect|try_reflect|java_method)\b", re.IGNORECASE)

EXAMPLE_QUESTION = """
SELECT o.channel, count(*) AS orders, sum(o.order_amount) AS gmv
FROM order_info o
GROUP BY o.channel
ORDER BY orders DESC, o.channel
"""


def check_read_only(sql: str) -> str:
    """Accept one SELECT or WITH statement (a trailing ';' is dropped)."""
    text = sql.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    if ";" in text:
        raise ValueError("only one statement is allowed")
    if not READ_ONLY.match(text):
        raise ValueError("only SELECT or WITH queries are allowed")
    if CALLS_JAVA.search(text):
        raise ValueError("functions that call Java methods are not allowed")
    return text


def read_only_session(spark: SparkSession, root: str) -> SparkSession:
    """A new session on the same cluster whose catalog holds only the committed tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    store = Store(session, root)
    for name in STORED_TABLES:
        if store.has(name):
            store.committed_once(name).drop("import_batch_id").createOrReplaceTempView(name)
    return session


def run_read_only(spark: SparkSession, root: str, sql: str = EXAMPLE_QUESTION, max_rows: int = MAX_ROWS) -> DataFrame:
    """Answer one read-only SQL question over the committed tables, at most ``max_rows`` rows.

    The question runs as a subquery, where the parser accepts nothing that writes.
    """
    text = check_read_only(sql)
    return read_only_session(spark, root).sql(f"SELECT * FROM (\n{text}\n) LIMIT {int(max_rows)}")


def adhoc_readonly_query(spark: SparkSession, root: str) -> DataFrame:
    """Orders and GMV per raw channel, asked as an ad-hoc read-only question."""
    return run_read_only(spark, root)


def file_identity(spark: SparkSession, path: str, glob: str = "*", max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """SHA-256, byte size and size-guard flag of every file under ``path`` matching ``glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(
        F.col("path"),
        F.col("length").alias("file_size"),
        F.sha2(F.col("content"), 256).alias("file_hash"),
        (F.col("length") > max_bytes).alias("too_large"),
    )
