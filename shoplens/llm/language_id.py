"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language gets a Zstandard
raw-content dictionary of training texts; a text is cut into pieces, every piece is compressed
with every dictionary, and the language with the smallest total wins.  Pieces keep the
dictionary's share alive in long texts, which would otherwise become their own dictionary.
A-Z are compressed in lower case, and ASCII digits and symbols are left out on both sides.

The dictionaries are the only thing learned.  They hold ``SAMPLE_SLOTS`` excerpts of
``EXCERPT_CHARS`` a language: from the texts with the smallest hash in each slot, each at a place that
another hash of the text picks, so a header that many texts share does not fill the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tables import free_name, held_out, load, texts_of
from shoplens.llm.text_blocks import column_bytes

SAMPLE_SLOTS = 256
EXCERPT_CHARS = 250
PIECE_BYTES = 2_048
LEVEL = 6
UNKNOWN = "und"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_NO_LETTERS = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def _letters(raw: bytes) -> bytes:
    return raw.translate(_LOWER, _NO_LETTERS)


def language_dictionaries(examples: DataFrame) -> dict[str, bytes]:
    """Dictionary content per language, from (text, lang) rows; rows with a null are skipped.

    One excerpt per language and slot is kept while Spark aggregates, so the driver receives
    SAMPLE_SLOTS excerpts a language whatever the number of examples.  Languages come in the
    order of their number of examples, which decides ties.
    """
    turn = F.xxhash64("text")
    places = F.greatest(F.char_length("text") - EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.col("text").substr(F.pmod(F.hash("text"), places) + 1, F.lit(EXCERPT_CHARS))
    rows = (
        examples.where("lang is not null and text is not null and text rlike '\\\\p{L}'")
        .select("lang", excerpt.alias("excerpt"), turn.alias("turn"))
        .groupBy("lang", F.pmod("turn", F.lit(SAMPLE_SLOTS)).alias("slot"))
        .agg(F.min_by("excerpt", F.struct("turn", "excerpt")).alias("excerpt"), F.count("*").alias("examples"))
        .orderBy("lang", "slot")
        .collect()
    )
    excerpts: dict[str, list[bytes]] = {}
    examples_of: dict[str, int] = {}
    for row in rows:
        excerpts.setdefault(row["lang"], []).append(_letters(row["excerpt"].encode()))
        examples_of[row["lang"]] = examples_of.get(row["lang"], 0) + row["examples"]
    return {lang: b"\n".join(excerpts[lang]) for lang in sorted(excerpts, key=lambda x: (-examples_of[x], x))}


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005
) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` and ``rejected`` after their columns.

    ``score`` runs from 0 (all languages alike) to 1; ``rejected`` marks texts whose best two
    totals differ by less than ``min_margin`` of the best, for callers that need certainty.
    Texts that are null or hold no letter are ``und`` with score 0, and so are all texts when
    there are no dictionaries.
    """
    names = list(dictionaries)
    schema = T.StructType(
        documents.schema.fields
        + [
            T.StructField(free_name(documents, "lang_pred"), T.StringType()),
            T.StructField(free_name(documents, "score"), T.DoubleType()),
            T.StructField(free_name(documents, "rejected"), T.BooleanType()),
        ]
    )
    letter = free_name(documents, "has_letter")
    text_at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False))
        for batch in batches:
            data, offsets = column_bytes(batch.column(text_at))
            langs, scores, rejected = [], [], []
            has_letter = batch.column(batch.num_columns - 1).to_pylist()
            for begin, end, known in zip(offsets[:-1].tolist(), offsets[1:].tolist(), has_letter, strict=True):
                if not known or not coders:
                    langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                    continue
                sizes = np.zeros(len(coders))
                letters = _letters(data[begin:end].tobytes())
                for at in range(0, len(letters) or 1, PIECE_BYTES):
                    piece = letters[at : at + PIECE_BYTES]
                    sizes += [len(coder.compress(piece)) for coder in coders]
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                margin = float((others.min() - sizes[best]) / sizes[best]) if len(others) else 1.0
                langs.append(names[best])
                scores.append(1.0 - float(np.exp(-20.0 * margin)))
                rejected.append(margin < min_margin)
            columns = [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    has_letter = F.coalesce(F.col("text").cast("string").rlike("\\p{L}"), F.lit(False))
    return documents.withColumn(letter, has_letter).mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    documents = load(spark, folder, "documents")
    examples = documents.where(~held_out(4, 2)).select("text", "lang")
    return identify_language(texts_of(documents), language_dictionaries(examples)).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )
