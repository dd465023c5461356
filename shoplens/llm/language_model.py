"""Log probabilities of texts under a hashed maximum-entropy model, next to a word-count base.

The model predicts each word in two steps, a softmax over word classes and one over the words of
the class.  Both use features of the words before it: the previous word, the one before that (a
skip), and the pair of their classes.  A class may hold very many words, so its softmax is taken
along a tree: the hash of a word leads from branch to branch, and each branch has a small softmax of
its own.  Every softmax starts from the training counts below its branches, so without learned
weights a word has its smoothed share of the counts.  Words are classed by their last letters, so
unseen words have a class too, and the probabilities of all words and one unknown word for each
class add up to 1.

The trees have twice as many leaves as the training texts have distinct words, and the hashed
weight tables grow with that number too, up to what a task can hold (``MOST_WORDS``).  The few words
that meet in a leaf share its probability by their counts.

Training runs in rounds of distributed gradient updates.  In a round every task starts from the
same weights, takes gradient steps over its texts, and returns the changes; Spark averages them
by the number of words seen.  The model is kept in pieces, each averaged by a task, so Spark's driver never
holds more than one of them.  Each round uses its own share of the training texts, all rounds
together every text once.

Counts cover every distinct word of the training texts.  They reach the texts through the word
groups of ``word_groups``: one row for each distinct word of a group, not one for each word.
"""

from __future__ import annotations

import io
import math
import pickle
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import held_out, load, texts_of
from shoplens.llm.text_blocks import TextBlock, column_bytes, mix, signed, text_blocks
from shoplens.llm.word_groups import unpack_numbers, word_groups
from shoplens.session import checkpointed, ensure_checkpoint_dir

CLASSES = 32
END = CLASSES - 1
ROUNDS = 2
STEP_WORDS = 4096
RATE = 0.7
CHUNKS = 16
#: Trees and weight tables stop growing at this number of distinct words.
MOST_WORDS = 1 << 22
#: Branches of a tree node at most.
MOST_BRANCHES = 20
#: Sums of weights count up to this size, far beyond what training reaches, so their exponentials stay finite.
MOST_WEIGHT = 60

_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _kinds(names: np.ndarray, last: np.ndarray, before_last: np.ndarray) -> np.ndarray:
    """Names of words with their class in the lowest bits."""
    ending = (last.astype(np.uint32) * 257 + before_last) * np.uint32(2654435761) >> np.uint32(16)
    return names & ~np.uint64(CLASSES - 1) | (ending % END).astype(np.uint64)


def _classes(kinds: np.ndarray) -> np.ndarray:
    return (kinds & kinds.dtype.type(CLASSES - 1)).astype(np.int64)


def _block_kinds(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of a block's words and the offsets of its texts among them."""
    starts, ends, first = block.words()
    low = block.lowered()
    before = np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0) if len(low) else np.zeros(0, np.uint8)
    return _kinds(block.word_names(starts, ends), low[ends - 1], before), first


@dataclass
class Counts:
    """Training tokens and distinct words of each class; the end of a text is a word of its own."""

    tokens: np.ndarray
    words: np.ndarray


def _context(kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind of each token and its three features; every text gets an end token."""
    texts = len(first) - 1
    at = np.arange(len(kinds)) + np.repeat(np.arange(texts), np.diff(first))
    opens = first[:-1] + np.arange(texts)
    size = len(kinds) + texts
    tokens = np.full(size, END, np.uint64)
    tokens[at] = kinds
    places = np.arange(size) - np.repeat(opens, np.diff(np.append(opens, size)))
    one, two = np.roll(tokens, 1), np.roll(tokens, 2)
    one[places < 1], two[places < 2] = END, END
    pair = (_classes(one) * CLASSES + _classes(two)).astype(np.uint64)
    return tokens, np.stack([mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(pair + np.uint64(3))])


@dataclass
class Model:
    """Shares of the counts and weights of the softmax over classes and of those in the word trees.

    ``shares`` has one row for each node of a level; the first level is the classes.
    """

    shares: list[np.ndarray]
    class_weights: np.ndarray
    word_weights: np.ndarray

    def steps(self, tokens: np.ndarray, features: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The choices that lead to each token: which tokens make one, weights, their rows, shares, branch."""
        classes = _classes(tokens)
        rows = _remainders(features >> np.uint64(20), len(self.class_weights))
        yield np.arange(len(tokens)), self.class_weights, rows, self.shares[0], classes
        words = np.flatnonzero(classes != END)
        features, node = features[:, words], classes[words]
        branches, levels = self.word_weights.shape[1], len(self.shares) - 1
        leaf = _leaves(tokens[words], branches**levels)
        for level in range(1, levels + 1):
            branch = leaf // branches ** (levels - level) % branches
            rows = _remainders(mix(features + (node * MOST_BRANCHES + level).view(np.uint64)), len(self.word_weights))
            yield words, self.word_weights, rows, self.shares[level].take(node, axis=0), branch
            node = node * branches + branch


def _remainders(values: np.ndarray, size: int) -> np.ndarray:
    """Remainders of unsigned numbers; numpy divides by one number much faster than it takes remainders."""
    parts = values // np.uint64(size)
    parts *= np.uint64(size)
    return np.subtract(values, parts, out=parts).view(np.int64)


def _leaves(kinds: np.ndarray, size: int) -> np.ndarray:
    """Leaf of each word in the tree of its class."""
    return _remainders(kinds >> np.uint64(8), size)


def _odds(weights: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of all branches for some tokens, and their sums, from the weights of each token's three features."""
    odds = weights[0] + weights[1]
    odds += weights[2]
    np.clip(odds, -MOST_WEIGHT, MOST_WEIGHT, out=odds)
    np.exp(odds, out=odds)
    odds *= shares
    return odds, odds @ np.ones(odds.shape[1], np.float32)


def _places(odds: np.ndarray, branch: np.ndarray) -> np.ndarray:
    """Where each token's branch lies in the flat array of all odds."""
    return np.arange(0, odds.size, odds.shape[1]) + branch


def _step(weights: np.ndarray, rows: np.ndarray, slope: np.ndarray, moved: np.ndarray | None = None) -> None:
    """Move the weights of some tokens' features against the slope; a feature's equal rows move once, by their sum.

    ``rows`` has a line for each feature, or is the only one.  ``moved`` may bring the weights of these rows; it is
    used up.
    """
    row, tokens = rows.reshape(-1), len(slope)
    if moved is None:
        moved = weights.take(row, axis=0)
    moved.reshape(-1, *slope.shape)[:] -= slope * np.float32(RATE / 5)
    places = np.arange(len(row), dtype=np.min_scalar_type(len(row)))
    last = np.empty(len(weights), places.dtype)
    last.put(row, places)
    leader = last.take(row)
    others = np.flatnonzero(leader != places)
    if len(others):
        # Most rows occur once.  Of equal ones the last is written last, so only that one needs the sum.
        leaders = leader.take(others)
        order = np.argsort(leaders, kind="stable")
        leaders = leaders.take(order)
        opens = np.flatnonzero(np.append(True, leaders[1:] != leaders[:-1]))
        leads = leaders.take(opens).astype(np.int64)
        groups = np.arange(len(opens))
        ends = np.append(opens[1:], len(others)) + groups
        equal = np.empty(len(others) + len(leads), np.int64)
        equal[np.arange(len(others)) + np.repeat(groups, np.diff(opens, append=len(others)))] = others.take(order)
        equal[ends] = leads
        opens += groups
        # Each feature moves a row by its own mean, also where two features share the row.
        feature = equal // tokens
        cuts = np.append(True, feature[1:] != feature[:-1])
        cuts[opens] = True
        sizes = np.diff(np.flatnonzero(cuts), append=len(equal))
        change = slope.take(equal - feature * tokens, axis=0)
        change *= np.repeat((RATE / (sizes + 4)).astype(np.float32), sizes)[:, None]
        moved[leads] = weights.take(row.take(leads), axis=0) - np.add.reduceat(change, opens, axis=0)
    # Whole rows as single items are written faster.
    item = np.dtype((np.void, weights.itemsize * weights.shape[1]))
    weights.view(item).reshape(-1).put(row, moved.view(item))


def _pack(value: object) -> bytes:
    """A value to broadcast; leaf counts repeat and many weights are zero, so they pack well."""
    packed = io.BytesIO()
    with zstandard.ZstdCompressor(level=1).stream_writer(packed, closefd=False) as stream:
        pickle.dump(value, stream, protocol=5)
    return packed.getvalue()


def _unpack(packed: bytes) -> object:
    with zstandard.ZstdDecompressor().stream_reader(packed) as stream:
        return pickle.load(io.BufferedReader(stream))


def _free_unused() -> None:
    """Give back what Arrow keeps from earlier tasks, as Python workers stay alive between stages."""
    pa.default_memory_pool().release_unused()


def _joined(pieces: list[Broadcast], size: int) -> np.ndarray:
    """The numbers that the pieces hold; zeros without any."""
    values, at = np.zeros(size, np.float32), 0
    for piece in pieces:
        part = _unpack(piece.value)
        values[at : at + len(part)] = part
        at += len(part)
    return values


@dataclass
class SentModel:
    """A model on its way to the tasks: its sizes, and its leaf counts and weights in packed pieces."""

    counts: Counts
    levels: int
    branches: int
    class_rows: int
    word_rows: int
    leaves: list[Broadcast] = field(default_factory=list)
    weights: list[Broadcast] = field(default_factory=list)

    def load(self) -> tuple[Model, np.ndarray, np.ndarray]:
        """The model, all its weights in one array that it shares, and its leaf counts."""
        _free_unused()
        leaves = _joined(self.leaves, CLASSES * self.branches**self.levels)
        shares, below = [], leaves
        for _ in range(self.levels):
            below = below.reshape(-1, self.branches)
            total = below.sum(axis=1)
            shares.append(below / np.maximum(total, np.float32(0.5))[:, None])
            below = total
        tokens = self.counts.tokens + 0.5
        shares.append((tokens / tokens.sum()).astype(np.float32)[None])
        cut = self.class_rows * CLASSES
        weights = _joined(self.weights, cut + self.word_rows * self.branches)
        of_classes, of_words = weights[:cut].reshape(-1, CLASSES), weights[cut:].reshape(-1, self.branches)
        return Model(shares[::-1], of_classes, of_words), weights, leaves


def _train(sent: SentModel):
    """Gradient steps over a task's texts; the changes of the weights leave in chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warnings.simplefilter("ignore", RuntimeWarning)
        model, weights, _ = sent.load()
        seen = 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens, features = _context(*_block_kinds(block))
                for at in range(0, len(tokens), STEP_WORDS):
                    part = slice(at, at + STEP_WORDS)
                    for _, table, rows, shares, wanted in model.steps(tokens[part], features[:, part]):
                        if not len(wanted):
                            continue
                        found = table.take(rows.reshape(-1), axis=0)
                        slope, total = _odds(found.reshape(len(rows), len(wanted), -1), shares)
                        slope /= total[:, None]
                        slope.reshape(-1)[_places(slope, wanted)] -= 1.0
                        _step(table, rows, slope, found)
                seen += len(tokens)
        if seen:
            for i, new in enumerate(np.array_split(weights, CHUNKS)):
                change = new - _unpack(sent.weights[i].value) if sent.weights else new
                yield _chunk(i, change.astype(np.float16).tobytes(), seen)

    return run


def _chunk(number: int, packed: bytes, seen: int) -> pa.RecordBatch:
    columns = [pa.array([number], pa.int32()), pa.array([packed], pa.binary()), pa.array([seen], pa.int64())]
    return pa.record_batch(columns, names=["chunk", "packed", "seen"])


def _add_chunks(kind: type, finish):
    """Sum the values of each chunk as they stream in, weighted by the tokens seen, and pack what ``finish`` makes of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        seen: dict[int, int] = {}
        for batch in batches:
            for chunk, packed, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[chunk] = sums.get(chunk, 0.0) + np.frombuffer(packed, kind).astype(np.float64) * n
                seen[chunk] = seen.get(chunk, 0) + n
        for chunk, total in sums.items():
            yield _chunk(chunk, _pack(finish(chunk, total.astype(np.float32), seen[chunk])), seen[chunk])

    return run


def _summed(rows: DataFrame, task, kind: type, finish) -> list[Broadcast]:
    """The sum over the arrays that one task for each core returns, sent on piece by piece."""
    context = rows.sparkSession.sparkContext
    schema = "chunk int, packed binary, seen bigint"
    chunks = rows.coalesce(context.defaultParallelism).mapInArrow(task, schema)
    summed = chunks.repartition(CHUNKS, "chunk").mapInArrow(_add_chunks(kind, finish), schema)
    sent = {row["chunk"]: context.broadcast(bytes(row["packed"])) for row in summed.toLocalIterator()}
    return [sent[chunk] for chunk in sorted(sent)]


def _leaf_counts(size: int):
    """Smoothed training counts of the leaves of all trees, from the packed words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES * size)
        for batch in batches:
            for packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                kinds, counts = np.frombuffer(packed[0], np.uint64), np.frombuffer(packed[1], np.int64)
                new = np.frombuffer(packed[2], bool) & (counts > 0)
                np.add.at(sums, _classes(kinds[new]) * size + _leaves(kinds[new], size), counts[new] + 0.5)
        for i, part in enumerate(np.array_split(sums, CHUNKS)):
            yield _chunk(i, part.astype(np.float32).tobytes(), 1)

    return run


def untrained_model(words: DataFrame, counts: Counts) -> SentModel:
    """The model that follows the counts alone, sized by the distinct words."""
    distinct = min(max(int(counts.words.sum()), CLASSES), MOST_WORDS)
    wanted = 2 * distinct / END
    levels = max(1, math.ceil(math.log(wanted, MOST_BRANCHES)))
    branches = max(2, math.ceil(wanted ** (1 / levels)))
    packs = words.select("kinds", "counts", "firsts")
    leaves = _summed(packs, _leaf_counts(branches**levels), np.float32, lambda chunk, total, seen: total)
    return SentModel(counts, levels, branches, max(6144, distinct // 16), max(8192, distinct // 3), leaves)


def _averaged(weights: list[Broadcast]):
    """New weights of a chunk: the earlier ones and the mean change."""

    def finish(chunk: int, total: np.ndarray, seen: int) -> np.ndarray:
        total /= seen
        return total + _unpack(weights[chunk].value) if weights else total

    return finish


def train(texts: DataFrame, model: SentModel) -> SentModel:
    """The model after all rounds, from (doc_id, text) rows to learn from."""
    for turn in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        weights = _summed(share, _train(model), np.float16, _averaged(model.weights))
        if weights:
            for piece in model.weights:
                piece.destroy()
            model = replace(model, weights=weights)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training count of every distinct word of every group, with the word's kind."""
    for group in word_groups(batches, fold_case=True, with_words=True):
        counts = np.zeros(len(group.names), np.int64)
        for block in group.blocks:
            learned = np.repeat(~block.rows.column(1).to_numpy(zero_copy_only=False), np.diff(block.first))
            counts[block.in_group] += np.bincount(block.numbers[learned], minlength=len(block.names))
        words = TextBlock(0, *column_bytes(group.words()))
        ends, starts = words.offsets[1:], words.offsets[:-1]
        low = words.lowered()
        kinds = _kinds(group.names, low[ends - 1], np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0))
        for at in range(0, len(counts), 100_000):
            part = slice(at, at + 100_000)
            size = len(counts[part])
            yield pa.record_batch(
                [
                    pa.array(signed(group.names[part])),
                    pa.array(np.full(size, group.key)),
                    pa.array(np.arange(at, at + size, dtype=np.int32)),
                    pa.array(signed(kinds[part])),
                    pa.array(counts[part].astype(np.int64)),
                ],
                names=["name", "part", "slot", "kind", "n"],
            )


def _pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counted words in packs by group; each batch also tells what it adds to each class."""
    for batch in batches:
        part, slot, kind, total, is_first = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(part):
            continue
        new = is_first & (total > 0)
        tokens = np.bincount(_classes(kind[new]), weights=total[new], minlength=CLASSES).astype(np.int64)
        words = np.bincount(_classes(kind[new]), minlength=CLASSES)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.append(True, part[order][1:] != part[order][:-1])).tolist() + [len(order)]
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = order[a:b]
            rows.append((int(part[at[0]]), slot[at].tobytes(), kind[at].tobytes(), total[at].tobytes(), is_first[at].tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 4), strict=True)]
        nothing = [None] * (len(rows) - 1)
        columns += [pa.array([x.tolist(), *nothing], pa.list_(pa.int64())) for x in (tokens, words)]
        yield pa.record_batch(columns, names=["part", "slots", "kinds", "counts", "firsts", "class_tokens", "class_words"])


def _number_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _free_unused()
    for group in word_groups(batches, fold_case=True):
        for rows, packed in group.packed_texts():
            sizes = np.full(len(packed), len(group.names), np.int32)
            yield pa.record_batch(
                [pa.array(np.full(len(packed), group.key)), *rows.columns, packed, pa.array(sizes)],
                names=["part", "doc_id", "held_out", "numbers", "n_words"],
            )


def _log_chances(model: Model, tokens: np.ndarray, features: np.ndarray, is_seen: np.ndarray) -> np.ndarray:
    """Log probabilities of each token's class and, if it was seen, its leaf.

    The weights of this model are exponentials already, so that none are taken for each token.
    """
    chances = []
    for which, factors, rows, odds, branch in model.steps(tokens, features):
        for row in rows:
            found = factors.take(row, axis=0)
            found *= odds
            odds = found
        with np.errstate(invalid="ignore"):  # unseen words may lead to branches without counts
            chances.append(odds.take(_places(odds, branch)) / (odds @ np.ones(odds.shape[1], np.float32)))
    logs = np.log(chances[0], dtype=np.float64)
    inside = reduce(np.multiply, chances[1:], np.ones(len(which)))
    inside[~is_seen[which]] = 1.0
    logs[which] += np.log(inside)
    return logs


def _score(sent: SentModel):
    loaded = []  # by the first group of a task, for all its groups

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        if not loaded:
            loaded.append(sent.load())
            weights = loaded[0][1]
            np.clip(weights, -MOST_WEIGHT / 3, MOST_WEIGHT / 3, out=weights)
            np.exp(weights, out=weights)
        counts, (model, _, leaves) = sent.counts, loaded[0]
        size = texts["n_words"][0].as_py() if len(texts) else 0
        slots = np.frombuffer(b"".join(words["slots"].to_pylist()), np.int32)
        if len(slots) != size:
            raise RuntimeError("the texts were read in another order the second time; write them to a table first")
        kinds, totals = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        kinds[slots] = np.frombuffer(b"".join(words["kinds"].to_pylist()), np.uint64)
        totals[slots] = np.frombuffer(b"".join(words["counts"].to_pylist()), np.int64)
        all_tokens, all_words = counts.tokens.sum(), counts.words.sum()
        base = np.log10((totals + 0.5) / (all_tokens + 0.5 * (all_words + 1)))
        base_end = np.log10((counts.tokens[END] + 0.5) / (all_tokens + 0.5 * (all_words + 1)))
        room = counts.tokens + 0.5 * (counts.words + 1)
        classes, tree = _classes(kinds), len(leaves) // CLASSES
        # An unknown word has its class's share of one unseen word; the trees divide the rest.
        inside = np.log10(0.5 / room[classes])
        seen = totals > 0
        leaf = leaves[classes[seen] * tree + _leaves(kinds[seen], tree)]
        inside[seen] = np.log10((totals[seen] + 0.5) / leaf * (1 - 0.5 / room[classes[seen]]))
        inside_end = np.log10((counts.tokens[END] + 0.5) / room[END])
        numbers = [unpack_numbers(x.as_buffer()) for x in texts["numbers"]]
        sizes = np.array([len(n) for n in numbers], np.int64)
        known, base_scores, scores = (np.zeros(len(numbers)) for _ in range(3))
        at = 0
        while at < len(numbers):  # texts of about a hundred thousand words at a time
            to = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), 100_000)) + at)
            first = np.append(0, np.cumsum(sizes[at:to]))
            flat = np.concatenate(numbers[at:to])
            text = np.repeat(np.arange(to - at), sizes[at:to])
            known[at:to] = np.bincount(text, weights=totals[flat] > 0, minlength=to - at)
            base_scores[at:to] = np.bincount(text, weights=base[flat], minlength=to - at) + base_end
            tokens, features = _context(kinds[flat], first)
            is_seen = np.ones(len(tokens), bool)
            is_seen[np.arange(len(flat)) + text] = seen[flat]
            log_odds = np.zeros(len(tokens))
            for a in range(0, len(tokens), STEP_WORDS):
                part = slice(a, a + STEP_WORDS)
                log_odds[part] = _log_chances(model, tokens[part], features[:, part], is_seen[part])
            token_text = np.repeat(np.arange(to - at), sizes[at:to] + 1)
            scores[at:to] = (
                np.bincount(token_text, weights=log_odds, minlength=to - at) / np.log(10)
                + np.bincount(text, weights=inside[flat], minlength=to - at)
                + inside_end
            )
            at = to
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(sizes + 1),
                "n_known": pa.array(known.astype(np.int64) + int(counts.tokens[END] > 0)),
                "base_score": pa.array(base_scores),
                "score": pa.array(scores),
            }
        )

    return run


def score_texts(documents: DataFrame, is_held_out) -> DataFrame:
    """Token counts, base score and model score (log10 probabilities) of every document row.

    ``is_held_out`` is a boolean column; the model learns from the other rows.  Words are
    separated by ASCII white space, A-Z count as a-z, and every text ends with one end token, so a
    null or empty text has exactly that.  ``train_tokens`` is the number of tokens learned from;
    without any, all words are unknown.  The texts are read several times and must come in the
    same order each time, as files do; otherwise the job stops with an error.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = texts_of(documents).select("doc_id", is_held_out.alias("held_out"), "text")
    by_name = Window.partitionBy("name").orderBy("part")
    words = checkpointed(
        texts.mapInArrow(_count_words, "name bigint, part bigint, slot int, kind bigint, n bigint")
        .withColumn("total", F.sum("n").over(by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("part", "slot", "kind", "total", (F.row_number().over(by_name) == 1).alias("is_first"))
        .mapInArrow(
            _pack_counts,
            "part bigint, slots binary, kinds binary, counts binary, firsts binary, class_tokens array<bigint>, class_words array<bigint>",
        )
    )
    sums = [F.coalesce(F.sum(F.get(c, F.lit(i))), F.lit(0)) for c in ("class_tokens", "class_words") for i in range(CLASSES)]
    row = np.array(words.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first(), np.int64)
    counts = Counts(row[:CLASSES], row[CLASSES:])
    learned = texts.where(~F.col("held_out"))
    counts.tokens[END] = learned.count()
    counts.words[END] = int(counts.tokens[END] > 0)
    model = train(learned.select("doc_id", "text"), untrained_model(words, counts))
    numbers = texts.mapInArrow(
        _number_texts, "part bigint, doc_id bigint, held_out boolean, numbers binary, n_words int"
    )
    scored = (
        numbers.groupBy("part")
        .cogroup(words.select("part", "slots", "kinds", "counts").groupBy("part"))
        .applyInArrow(_score(model), _SCORES)
    )
    return scored.withColumn("train_tokens", F.lit(int(counts.tokens.sum())).cast("bigint"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a fifth of them is never learned from."""
    return score_texts(load(spark, folder, "documents"), held_out(5, 1)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
