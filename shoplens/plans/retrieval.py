"""Knowledge retrieval as batch jobs: chunking, term-overlap ranking and evaluation.

* Chunking splits every document at ``#``–``###`` headings with array functions inside
  one row, so no document is shuffled or gathered.
* Ranking answers all questions at once through an inverted index: question terms and
  chunk terms meet in an equi join on the term, overlaps are counted per (question,
  chunk), and the best three per question are kept with a two-level top-k (first within
  hash buckets of chunks, then per question), so a question matching millions of chunks
  never sorts them in one task.
* Evaluation finds the documents containing each benchmark passage through a rare
  "anchor" word of the passage (an inner word, which must appear as a whole word in any
  document containing the passage) and verifies containment only on those candidates.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import strip
from shoplens.session import checkpointed, ensure_checkpoint_dir
from shoplens.sources.store import Store

HEADING = r"^#{1,3}\s+"
TOP_K = 3
BUCKETS = 64


def markdown_body(documents: DataFrame) -> DataFrame:
    """(source, body): each document as a markdown file titled by its language."""
    return documents.select(
        F.col("doc_id").cast("string").alias("source"),
        F.concat(F.lit("# "), F.coalesce(F.col("lang"), F.lit("")), F.lit("\n"), F.coalesce(F.col("text"), F.lit(""))).alias("body"),
    )


def split_sections(docs: DataFrame) -> DataFrame:
    """Heading sections of every (source, body): chunk_id, source, title, content, position."""
    heading = F.lit("(?U)" + HEADING)
    lines = F.split(F.col("body"), "\n", -1)
    with_lines = docs.select("source", lines.alias("lines"))
    n = F.size("lines")
    heads = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("lines", i).rlike("(?U)" + HEADING))
    with_heads = with_lines.withColumn("heads", heads)

    def section(k: Column) -> Column:
        is_pre = k == 0
        title = F.when(is_pre, F.col("source")).otherwise(
            strip(F.regexp_replace(F.element_at("lines", F.element_at("heads", F.greatest(k, F.lit(1)))), heading, ""))
        )
        first = F.when(is_pre, F.lit(1)).otherwise(F.element_at("heads", F.greatest(k, F.lit(1))) + 1)
        last = F.when(k == F.size("heads"), n).otherwise(F.element_at("heads", F.least(k + 1, F.size("heads"))) - 1)
        length = F.greatest(last - first + 1, F.lit(0))
        content = strip(F.array_join(F.slice("lines", first, length), "\n"))
        return F.struct(title.alias("title"), content.alias("content"))

    sections = F.transform(F.sequence(F.lit(0), F.size("heads")), section)
    kept = F.filter(sections, lambda s: s["content"] != "")
    exploded = with_heads.select("source", F.posexplode(kept).alias("position", "s"))
    return exploded.select(
        F.substring(F.sha2(F.concat_ws("\n", "source", "s.title", "s.content"), 256), 1, 16).alias("chunk_id"),
        "source",
        F.col("s.title").alias("title"),
        F.col("s.content").alias("content"),
        F.col("position").cast("int").alias("position"),
    )


def terms(text: Column) -> Column:
    """Set of terms: CJK bigrams of runs of two or more, and runs of two or more [a-z0-9_],
    after lower-casing and deleting all whitespace."""
    normalized = F.regexp_replace(F.lower(text), r"(?U)\s+", "")
    runs = F.regexp_extract_all(normalized, F.lit("[\\x{4e00}-\\x{9fff}]{2,}"), 0)
    bigrams = F.flatten(F.transform(
        runs, lambda r: F.transform(F.sequence(F.lit(1), F.length(r) - 1), lambda i: F.substring(r, i, 2))
    ))
    latin = F.regexp_extract_all(normalized, F.lit("[a-z0-9_]{2,}"), 0)
    return F.array_distinct(F.concat(bigrams, latin))


def rank_chunks(chunks: DataFrame, questions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k chunks per question by term overlap: item_id, rank, chunk_id, source, title, score."""
    q = questions.select("item_id", F.col("text").alias("question"), terms(F.col("text")).alias("q_terms"))
    q_terms = q.select("item_id", F.size("q_terms").alias("n_q"), F.explode("q_terms").alias("term"))
    # One pass over the chunks: content terms flagged in_c, title terms flagged in_t.
    flagged = F.concat(
        F.transform(terms(F.concat_ws("\n", "title", "content")), lambda t: F.struct(t.alias("term"), F.lit(1).alias("in_c"), F.lit(0).alias("in_t"))),
        F.transform(terms(F.col("title")), lambda t: F.struct(t.alias("term"), F.lit(0).alias("in_c"), F.lit(1).alias("in_t"))),
    )
    # Only terms that some question asks for can score: drop the rest right after the
    # explode, before anything is shuffled.
    asked = q_terms.select("term").distinct()
    chunk_terms = chunks.select("chunk_id", F.inline(flagged)).join(asked, "term", "left_semi").groupBy(
        "chunk_id", "term"
    ).agg(F.max("in_c").alias("in_c"), F.max("in_t").alias("in_t"))
    hits = chunk_terms.join(q_terms, "term")
    overlap = hits.groupBy("item_id", "n_q", "chunk_id").agg(
        F.sum("in_c").alias("n_c"), F.sum("in_t").alias("n_t")
    ).where(F.col("n_c") > 0)
    # Texts are lower-cased before the join: a chunk meets many questions there.
    detail = overlap.join(chunks.select("chunk_id", "source", "title", F.lower("content").alias("folded")), "chunk_id").join(
        q.select("item_id", F.lower("question").alias("asked")), "item_id"
    )
    bonus = F.when(F.col("folded").contains(F.col("asked")), F.lit(0.2)).otherwise(F.lit(0.0))
    scored = detail.select(
        "item_id", "chunk_id", "source", "title",
        (F.lit(0.7) * (F.col("n_c") / F.col("n_q")) + F.lit(0.3) * (F.col("n_t") / F.col("n_q")) + bonus).alias("score"),
    )
    order = [F.col("score").desc(), F.col("source").asc(), F.col("title").asc(), F.col("chunk_id").asc()]
    bucket = F.pmod(F.xxhash64("chunk_id"), F.lit(BUCKETS))
    local = scored.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("item_id", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "source", "title",
        round_binary(F.col("score")).alias("score"),
    )


def round_binary(score: Column) -> Column:
    """Round to four places by the exact binary value of each double (nearest, ties to even).

    Spark's ``round`` rounds the shortest decimal text of a double half-up, which differs
    when that text ends in a 5 at the fifth place (0.91875 is stored as 0.918749999…).
    An Arrow-batched pandas UDF, applied to the k ranked rows per question only; the
    function is defined here so that it travels to the workers by value.
    """

    def round4(scores: pd.Series) -> pd.Series:
        return scores.map(lambda v: None if pd.isna(v) else round(float(v), 4))

    return F.pandas_udf(round4, "double")(score)


# -- expected sources of benchmark passages -------------------------------------------------

WORD = r"[\p{L}\p{N}_]+"


def passages_in_documents(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """(item_id, source) for every document whose case-folded text contains the passage."""
    p = passages.select("item_id", F.lower("text").alias("p_text")).withColumn(
        "words", F.regexp_extract_all("p_text", F.lit(WORD), 0)
    )
    inner = p.select("item_id", "p_text", F.slice("words", 2, F.greatest(F.size("words") - 2, F.lit(0))).alias("inner"))
    d = documents.select(F.col("doc_id").cast("string").alias("source"), F.lower("text").alias("d_text"))
    doc_words = d.select("source", F.explode(F.array_distinct(F.regexp_extract_all("d_text", F.lit(WORD), 0))).alias("word"))
    anchors_all = inner.select("item_id", F.explode(F.array_distinct("inner")).alias("word"))
    # The words that documents share with passages give both the count of documents per word and
    # the candidates.  They are kept on disk meanwhile, so the texts are cut into words once.
    ensure_checkpoint_dir(documents.sparkSession)
    held = doc_words.join(anchors_all.select("word").distinct(), "word", "left_semi").persist(StorageLevel.DISK_ONLY)
    df = held.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # The rarest inner word of each passage; a passage absent from every document may have
    # an inner word no document holds (df 0), and then it has no candidates at all.
    scored = anchors_all.join(df, "word", "left").select("item_id", "word", F.coalesce("df", F.lit(0)).alias("df"))
    anchor = scored.groupBy("item_id").agg(F.min(F.struct("df", "word"))["word"].alias("word")).persist(StorageLevel.DISK_ONLY)
    anchor.count()  # once it is kept, the planner knows its size when it joins it
    anchored = checkpointed(held.join(anchor, "word").select("item_id", "source"))
    anchor.unpersist()
    held.unpersist()
    short = p.where(F.size("words").between(1, 2))
    candidates = anchored.unionByName(_holding_part(doc_words, short))
    verified = candidates.join(p.select("item_id", "p_text"), "item_id").join(d, "source").where(
        F.col("d_text").contains(F.col("p_text"))
    ).select("item_id", "source")
    # Passages without any word, such as a row of dots, can only be looked for in every text.
    wordless = p.where(F.size("words") == 0).select("item_id", "p_text")
    marks = d.join(wordless, F.col("d_text").contains(F.col("p_text"))).select("item_id", "source")
    return verified.unionByName(marks).distinct()


def _holding_part(doc_words: DataFrame, short: DataFrame) -> DataFrame:
    """(item_id, source) of documents with a word that contains the longest word of the passage.

    A passage of one or two words may begin and end inside words of a document.  Pieces of up to
    three characters lead from the passage's word to the distinct words of the corpus.  Without
    such passages the documents are not read for them.
    """
    if short.isEmpty():
        return short.select("item_id", F.lit("").alias("source")).limit(0)
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    asked = short.select("item_id", longest.alias("part")).withColumn("piece", F.substring("part", 1, 3))
    places = F.sequence(F.lit(1), F.length("word"))
    pieces = F.flatten(F.transform(places, lambda i: F.array(*[F.substring(F.col("word"), i, F.lit(n)) for n in (1, 2, 3)])))
    held = doc_words.select("word").distinct().select("word", F.explode(F.array_distinct(pieces)).alias("piece"))
    words = held.join(asked, "piece").where(F.col("word").contains(F.col("part"))).select("item_id", "word")
    return doc_words.join(words, "word").select("item_id", "source")


def evaluate(ranked: DataFrame, expected: DataFrame, cases: DataFrame) -> DataFrame:
    """total, hits, hit rate and mean reciprocal rank of the first expected source per case."""
    first = ranked.join(expected, ["item_id", "source"]).groupBy("item_id").agg(F.min("rank").alias("first_rank"))
    per_case = cases.select("item_id").join(first, "item_id", "left")
    return per_case.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("first_rank").alias("hits"),
        F.sum(F.when(F.col("first_rank").isNotNull(), 1.0 / F.col("first_rank"))).alias("_rr"),
    ).select(
        "total", "hits",
        F.when(F.col("total") > 0, F.col("hits") / F.col("total")).otherwise(F.lit(0.0)).alias("hit_rate"),
        F.when(F.col("total") > 0, F.coalesce(F.col("_rr"), F.lit(0.0)) / F.col("total")).otherwise(F.lit(0.0)).alias("mrr"),
    )


# -- jobs over a store folder ------------------------------------------------------------


def knowledge_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Heading sections of every document with stable chunk ids."""
    return split_sections(markdown_body(Store(spark, root).raw("documents")))


def retrieval_topk(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The three best chunks per benchmark question by term overlap."""
    store = Store(spark, root)
    return rank_chunks(chunk_table(store), store.raw("benchmark"), k)


def chunk_table(store: Store) -> DataFrame:
    """The chunks of the store's documents, materialised once (ranking reads them twice:
    for their terms and, for candidate pairs, for their text)."""
    ensure_checkpoint_dir(store.spark)
    return split_sections(markdown_body(store.raw("documents"))).checkpoint()


def retrieval_eval(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Hit rate and mean reciprocal rank of the top chunks over the benchmark questions."""
    store = Store(spark, root)
    documents, questions = store.raw("documents"), store.raw("benchmark")
    ranked = rank_chunks(chunk_table(store), questions, k)
    expected = passages_in_documents(documents, questions)
    return evaluate(ranked, expected, questions)
