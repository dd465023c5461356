"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, documents, corpus folder) and returns the documents that go on, with
their columns; the last one returns their token ids.  ``run`` writes every stage as a Parquet
table in the shared folder and reads it again for the next, so a lost executor costs at most
one stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import encode_documents, read_tokenizer
from shoplens.llm.decontamination import remove_contaminated
from shoplens.llm.near_duplicates import keep_one_of_each
from shoplens.llm.quality_classifier import fit_quality_model, labelled_texts, score_quality
from shoplens.llm.repeated_passages import without_repeated_passages
from shoplens.llm.tables import free_name, load
from shoplens.session import work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(labelled_texts(docs, load(spark, sf_dir, "labels")))
    score = free_name(docs, "score")
    return score_quality(docs, model).where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return remove_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, read_tokenizer())


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the folder's documents through all stages and return the encoded corpus."""
    folder = work_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    docs = load(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
