"""Markdown knowledge files as a document table.

Every ``*.md`` file under a folder (recursively) becomes one row ``(source, body)`` with
the path relative to the folder's parent as source, read with Spark's text source in
whole-file mode; ``shoplens.plans.retrieval.split_sections`` then cuts it into chunks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def markdown_files(spark: SparkSession, folder: str) -> DataFrame:
    """(source, body) of every markdown file below ``folder``, sources in sorted order."""
    base = folder.rstrip("/")
    files = spark.read.text(base, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.md").select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    # Paths come back as URIs; compare them without the scheme part.
    without_scheme = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", base)
    parent = without_scheme.rsplit("/", 1)[0] if "/" in without_scheme else ""
    path = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "")
    path = F.regexp_replace(path, "^/+", "/")
    source = F.regexp_replace(path, "^" + re.escape("/" + parent.lstrip("/")) + "/", "")
    return files.select(source.alias("source"), "body").orderBy("source")

