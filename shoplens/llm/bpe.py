"""Byte-pair encoding of whole corpora through a table of distinct words, and decoding.

Words are split at ASCII white space, which no token reaches across, so the ids of a text are the
ids of its words in order.  A corpus has far fewer distinct words than words:

1. Tasks read texts in groups of some megabytes and number each group's distinct words.
2. Spark brings equal words of all groups together, and the tokenizer encodes each once.
3. The ids return to their groups, where every text looks them up by the word numbers at its
   positions.

What moves between tasks are the distinct words of the groups and the packed word numbers of the
texts, not a row for each word.  Decoding joins ids with the id-to-piece table, whose
size is the vocabulary's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import load, texts_of
from shoplens.llm.word_groups import pack_numbers, unpack_numbers, word_groups

TOKENIZER_FILE = "word_bpe_49k.json"
#: Text bytes of a group: the ids of a whole group are in memory at once.
GROUP_BYTES = 10 << 20

_IDS = "doc_id bigint, n_tokens bigint, ids binary"


def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the word tokenizer in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _distinct_words(shares: int):
    """The distinct words of every group, dealt into shares by their names, a row for each share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for group in word_groups(batches, with_words=True, group_bytes=GROUP_BYTES):
            share = (group.names % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            words = group.words().take(pa.array(order))
            cuts = np.searchsorted(share[order], np.arange(shares + 1)).tolist()
            rows = []
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    text = " ".join(words.slice(a, b - a).to_pylist()).encode()
                    slots = np.diff(order[a:b], prepend=0)
                    rows.append((i, group.key, pack.compress(text), pack_numbers(slots)))
            if rows:
                types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch(columns, names=["share", "part", "words", "slots"])

    return run


def _word_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed word numbers of every text."""
    for group in word_groups(batches, group_bytes=GROUP_BYTES):
        for rows, packed in group.packed_texts():
            count = len(packed)
            yield pa.record_batch(
                [
                    pa.array(np.full(count, group.key)),
                    rows.column(0),
                    packed,
                    pa.array(np.full(count, len(group.names), np.int32)),
                ],
                names=["part", "doc_id", "numbers", "n_words"],
            )


def _encode_once(content: str):
    """Encode the words of each share when they first come; shares follow one another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, unpack = _tokenizer(content), zstandard.ZstdDecompressor()
        known: dict[str, list[int]] = {}
        share = None
        for batch in batches:
            for row in range(batch.num_rows):
                words = unpack.decompress(batch.column(2)[row].as_buffer()).decode().split(" ")
                if batch.column(0)[row].as_py() != share:
                    share = batch.column(0)[row].as_py()
                    known.clear()
                fresh = [w for w in words if w not in known]
                for word, found in zip(fresh, tokenizer.encode_batch_fast(fresh, add_special_tokens=False), strict=True):
                    known[word] = found.ids
                ids = [known[w] for w in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
                packed = [pa.array([pack_numbers(x)], pa.binary()) for x in (lengths, flat)]
                slots = batch.slice(row, 1)
                yield pa.record_batch(
                    [slots.column(1), slots.column(3), *packed], names=["part", "slots", "lengths", "ids"]
                )

    return run


def _ids_of_texts(texts: pa.Table, words: pa.Table) -> list[bytes]:
    """The ids of every text of one group, from its word numbers and the group's encoded words."""
    expected = texts["n_words"][0].as_py() if len(texts) else 0

    def joined(column: str, change=lambda x: x) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(change(unpack_numbers(x.as_buffer())) for x in words[column])])

    slots = joined("slots", np.cumsum).astype(np.int64)
    if len(slots) != expected:
        raise RuntimeError("the texts were read in another order the second time; write them to a table first")
    arrived = joined("ids").astype(np.uint32)
    lengths, begins = np.zeros(expected, np.int64), np.zeros(expected, np.int64)
    lengths[slots] = joined("lengths")
    begins[slots] = np.cumsum(lengths[slots]) - lengths[slots]
    ids = []
    for packed in texts["numbers"]:
        numbers = unpack_numbers(packed.as_buffer())
        length = lengths[numbers]
        total = int(length.sum())
        at = np.repeat(begins[numbers] - (np.cumsum(length) - length), length) + np.arange(total)
        ids.append(arrived[at].tobytes())
    return ids


def _join_pieces(ids: list[bytes], pieces: pa.Array) -> pa.Array:
    """The text that each list of ids stands for, by looking every id up among the pieces."""
    texts = []
    for at in range(0, len(ids), 256):
        part = ids[at : at + 256]
        offsets = np.cumsum([0] + [len(x) // 4 for x in part], dtype=np.int32)
        found = pieces.take(pa.array(np.frombuffer(b"".join(part), np.uint32)))
        texts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), found), " "))
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def _put_back(pieces: list[str] | None):
    """Encoded rows of one group, with the decoded text where there are pieces."""

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids = _ids_of_texts(texts, words)
        columns = {
            "doc_id": texts["doc_id"],
            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()),
        }
        if pieces is not None:
            columns["decoded"] = _join_pieces(ids, pa.array(pieces, pa.string()))
        return pa.table(columns)

    return run


def encode_documents(documents: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids) of every row; ``ids`` are little-endian unsigned 32-bit integers.

    ``tokenizer`` is the JSON of a tokenizer that drops white space.  The ids are those of encoding
    the whole text without special tokens.  Null and blank texts have no ids; repeated rows and
    null doc_ids come back as they are.  The texts are read twice and must come in the same order
    both times, as files do; otherwise the job stops with an error.  With ``decode`` the column
    ``decoded`` follows, as from ``decode_documents`` but without a second pass over the ids.
    """
    texts = texts_of(documents)
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = (
        texts.mapInArrow(_distinct_words(shares), "share int, part bigint, words binary, slots binary")
        .repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(_encode_once(tokenizer), "part bigint, slots binary, lengths binary, ids binary")
    )
    numbers = texts.mapInArrow(_word_numbers, "part bigint, doc_id bigint, numbers binary, n_words int")
    return numbers.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(
        _put_back(id_to_piece(tokenizer) if decode else None), _IDS + (", decoded string" if decode else "")
    )


def id_to_piece(tokenizer: str) -> list[str]:
    """The piece of every id; as long as the vocabulary."""
    pieces_of = _tokenizer(tokenizer)
    return [pieces_of.id_to_token(i) or "" for i in range(pieces_of.get_vocab_size(with_added_tokens=True))]


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The encoded documents with ``decoded``, the text that their ids stand for.

    Ids are joined with the id-to-piece table in each task.  Tokenizers without a decoder of their
    own join pieces with blanks, and so does this.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(id_to_piece(tokenizer))
    ids_at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(sent.value, pa.string())
        for batch in batches:
            decoded = _join_pieces(batch.column(ids_at).to_pylist(), pieces)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document and of the text they decode to."""
    decoded = encode_documents(load(spark, folder, "documents"), read_tokenizer(), decode=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
