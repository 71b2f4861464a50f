"""Prediction by partial matching over bytes: how well a corpus's own statistics predict a text.

The model is a trie of contexts: for up to ``ORDER`` preceding bytes, how often each byte followed.
Spark counts all runs of ``ORDER`` + 1 bytes of the training texts; shorter contexts are sums of those
counts.  A byte's probability comes from the longest known context in which it was seen.  Each longer
one is left by an escape, which takes half a count from every different byte seen there (method D), and
the bytes seen there are excluded from the shorter contexts.

All counted runs are kept, in a table.  What a byte's probability needs from contexts of ``NEAR`` bytes and
more lies in runs whose contexts end in the same ``NEAR`` bytes, so the table is dealt out by these; counts
of shorter contexts are limited by the alphabet, not by the corpus, and are sent to every worker.
Probabilities of the most frequent runs, at most 2**``RUN_BITS``, are sent along; the other runs of a text
are joined to the table.

Beside the model's score stands that of a plain word model, for comparison: every word by its share of
the training words.  Counts of the most frequent words, at most 2**``WORD_BITS``, are sent to the workers;
the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlyframe.llm.landing import landed
from hourlyframe.llm.language import held_out

ORDER = 5
NEAR = 3
RUN_BITS = 23
#: Parts in which a task builds its share of the trie, one after the other.
PARTS = 16
#: Bytes that never occur in UTF-8 stand for what lies before a text and for its end.
BEFORE, END = 0xFE, 0xFF
#: Bytes scored and counted together, and counts a task holds before it passes them on.
SCORED = 1 << 18
COUNTED = 1 << 22
HOLD = 1 << 21
WORD_BITS = 19


def _tails(keys: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each key."""
    return keys & np.uint64((1 << 8 * length) - 1)


def text_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, and each one's end, with the ``order`` bytes before it, as one number each; and where texts start."""
    data = np.frombuffer(b"".join(bytes([BEFORE]) * order + t + bytes([END]) for t in texts), np.uint8)
    keys, size = data.astype(np.uint64), 1
    while size <= order:
        more = min(size, order + 1 - size)
        keys = keys[:-more] << np.uint64(8 * more) | _tails(keys[more:], more)
        size += more
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes + order) - order
    real = np.ones(len(keys), bool)
    for back in range(order):
        real[ends[:-1] + back] = False
    return keys[real], np.cumsum(sizes) - sizes


def pieces(texts: Iterator[bytes], most: int) -> Iterator[list[bytes]]:
    """Lists of texts that hold ``most`` bytes or, where the last one is long, more."""
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t) + 1
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


class Table:
    """Unsigned keys to their places, by hashing with open addresses; finds whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.append(keys, np.uint64(0))
        self.slots = np.full(1 << bits, len(keys), np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[slot] == len(keys)
            self.slots[slot[free]] = left[free]
            lost = self.slots[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; the number of keys in the table for one that isn't there."""
        none = len(self.keys) - 1
        slot = self._slot(keys)
        found = self.slots[slot]
        open_ = np.flatnonzero((self.keys[found] != keys) & (found != none))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found[open_] = self.slots[slot[open_]]
            open_ = open_[(self.keys[found[open_]] != keys[open_]) & (found[open_] != none)]
        return found


@dataclass
class Level:
    """Contexts of one length.  All values are log10.

    For each follower, keyed by context and byte: ``seen`` is its count and ``first`` its probability if
    prediction starts here.  For each context: ``escape`` leaves it if prediction starts here; ``next_total``
    divides the counts of the next shorter context and ``next_escape`` leaves it, once the bytes seen here
    are excluded.
    """

    nodes: Table
    seen: np.ndarray
    first: np.ndarray
    contexts: Table
    escape: np.ndarray
    next_total: np.ndarray
    next_escape: np.ndarray


@dataclass
class Model:
    levels: list[Level]
    #: log10 probability of a byte that was seen nowhere.
    unseen: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text, its end included."""
        out = []
        for some in pieces(iter(texts), SCORED):
            keys, starts = text_keys(some, len(self.levels) - 1)
            out.append(np.add.reduceat(self._bytes(keys), starts))
        return np.concatenate(out) if out else np.zeros(0)

    def _bytes(self, keys: np.ndarray) -> np.ndarray:
        *shorter, longest = self.levels
        node = longest.nodes.find(keys)
        logs = longest.first[node]
        left = np.flatnonzero(node == len(longest.seen) - 1)  # bytes not predicted yet
        logs[left] = 0
        total = escape = np.full(len(left), np.nan)  # of the level they have reached; none where prediction has yet to start
        level, own = longest, keys[left]
        for length in range(len(shorter), -1, -1):
            context = level.contexts.find(own >> np.uint64(8))
            logs[left] += np.nan_to_num(np.where(np.isnan(total), level.escape[context], escape))
            total, escape = level.next_total[context], level.next_escape[context]
            if not length:
                break
            level, own = shorter[length - 1], _tails(own, length)
            node = level.nodes.find(own)
            hit = node < len(level.seen) - 1
            at, within = node[hit], total[hit]
            logs[left[hit]] += np.where(np.isnan(within), level.first[at], level.seen[at] - within)
            left, own, total, escape = left[~hit], own[~hit], total[~hit], escape[~hit]
        logs[left] += self.unseen
        return logs


class Counts:
    """Followers of the contexts of one length: how often each occurred, and each context's kinds and total."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts.astype(np.float64)
        self.contexts, self.first = np.unique(keys >> np.uint64(8), return_index=True)
        self.kinds = np.diff(np.append(self.first, len(keys))).astype(np.float64)
        self.total = self.sums(self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each context's followers."""
        return np.add.reduceat(values, self.first) if len(self.first) else np.zeros(0)


def _level(own: Counts, shorter: Counts | None, length: int) -> Level:
    with np.errstate(divide="ignore"):
        if shorter is None:
            next_total = next_escape = np.zeros(len(own.contexts))
        else:  # the next shorter context without the bytes seen in this one
            excluded = own.sums(shorter.counts[np.searchsorted(shorter.keys, _tails(own.keys, length))])
            up = np.searchsorted(shorter.contexts, _tails(own.contexts, length - 1))
            rest = 2 * (shorter.total[up] - excluded)
            next_total = np.log10(np.maximum(rest, 1e-9))
            next_escape = np.where(rest > 0, np.log10(np.maximum(shorter.kinds[up] - own.kinds, 1e-9)) - next_total, 0)
        total = np.log10(2 * own.total)
        seen = np.log10(2 * own.counts - 1)
    first = seen - np.repeat(total, own.kinds.astype(np.int64))
    seen, first, *fields = (np.append(x, np.nan) for x in (seen, first, np.log10(own.kinds) - total, next_total, next_escape))
    return Level(Table(own.keys), seen, first, Table(own.contexts), *fields)


@dataclass
class Trie:
    """Levels from the shortest contexts on, and the counts of the last one, on which longer ones build."""

    levels: list[Level]
    last: Counts | None
    unseen: float

    def grown(self, keys: np.ndarray, counts: np.ndarray, order: int) -> Trie:
        """With levels up to ``order`` from these runs, which must hold every run that shares their contexts' ends."""
        levels, last, unseen = [*self.levels], self.last, self.unseen
        for length in range(len(levels), order + 1):
            own = Counts(*_merged([(_tails(keys, length + 1), counts)]))
            levels.append(_level(own, last, length))
            if not length:
                unseen = -float(np.log10(max(255 - len(own.keys), 1)))
            last = own
        return Trie(levels, last, unseen)

    def model(self) -> Model:
        return Model(self.levels, self.unseen)


def build(keys: np.ndarray, counts: np.ndarray, order: int) -> Trie:
    """The trie of all runs of ``order`` + 1 bytes and their counts."""
    return Trie([], None, 0.0).grown(keys, counts, order)


def _texts(batch: pa.RecordBatch, column: int = 0) -> list[bytes]:
    return [t.as_py() or b"" for t in batch.column(column)]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def run_counts(texts: DataFrame, text: str, order: int = ORDER) -> DataFrame:
    """(run, n, total): every run of ``order`` + 1 bytes, how often it occurred, and how often its context did."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["run", "n"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for some in pieces((t for b in batches for t in _texts(b)), COUNTED):
            held.append(np.unique(text_keys(some, order)[0], return_counts=True))
            if sum(len(k) for k, _ in held) > HOLD:
                held = [_merged(held)]
                if len(held[0][0]) > HOLD // 2:
                    yield batch(*held.pop())
        if held:
            yield batch(*_merged(held))

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "run long, n long")
    context = Window.partitionBy(F.shiftright("run", 8))
    return counted.groupBy("run").agg(F.sum("n").alias("n")).withColumn("total", F.sum("n").over(context))


def short_contexts(runs: DataFrame, order: int = ORDER) -> Trie:
    """The levels of contexts below ``NEAR`` bytes; without any runs, every byte is as likely as any other."""
    length = min(order, NEAR - 1)
    tail = F.col("run").bitwiseAND((1 << 8 * (length + 1)) - 1)
    found = runs.groupBy(tail.alias("run")).agg(F.sum("n").alias("n")).toArrow()
    return build(found["run"].to_numpy().astype(np.uint64), found["n"].to_numpy(), length)


def run_scores(asked: DataFrame, runs: DataFrame, short: Trie, order: int = ORDER) -> DataFrame:
    """(row, score) for ``asked`` (row, run, n): sums of ``n`` times the run's log10 probability, several for a row.

    Asked runs meet the counted ones whose contexts end in the same bytes.  Of these a task holds one part at a
    time; the asked ones pass by.
    """
    shared = asked.sparkSession.sparkContext.broadcast(short)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, model = None, [], None
        for batch in batches:
            parts, runs, times = (batch.column(i).to_numpy() for i in (0, 2, 3))
            runs, counted = runs.astype(np.uint64), batch.column(1).is_null().to_numpy(zero_copy_only=False)
            rows = batch.column(1).fill_null(-1).to_numpy()
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[:len(parts)])
            values = np.zeros(len(runs))
            for start, end in zip(starts, np.append(starts[1:], len(parts)), strict=True):
                if parts[start] != part:
                    part, held, model = parts[start], [], None
                middle = start + int(counted[start:end].sum())
                if middle > start:
                    held.append((runs[start:middle], times[start:middle]))
                if end > middle:
                    if model is None:
                        held.append((runs[:0], times[:0]))
                        model, held = shared.value.grown(*_merged(held), order).model(), []
                    values[middle:end] = model._bytes(runs[middle:end]) * times[middle:end]
            found, at = np.unique(rows[~counted], return_inverse=True)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(at, values[~counted]))], names=["row", "score"])

    near = F.shiftright("run", 8).bitwiseAND((1 << 8 * NEAR) - 1)
    met = runs.select(F.lit(None).cast("long").alias("row"), "run", "n").unionByName(asked)
    return (met.repartition(near).select(F.pmod(F.xxhash64(near), F.lit(PARTS)).alias("part"), "row", "run", "n")
            .sortWithinPartitions("part", F.col("row").asc_nulls_first()).mapInArrow(score, "row long, score double"))


def words(text: bytes) -> Counter:
    """Counts of the lower-cased words between white space, and one end of text, which stands as an empty word."""
    found = Counter(text.lower().split())
    found[b""] = 1
    return found


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word, count) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(held: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        held: Counter = Counter()
        for b in batches:
            for t in _texts(b):
                held.update(t.lower().split())
            held[b""] += len(b)
            if len(held) > HOLD // 4:
                yield batch(held)
                held = Counter()
        yield batch(held)

    return texts.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count")).where("count > 0")


def known_runs(texts: list[bytes], table: Table, logs: np.ndarray, order: int) -> tuple[np.ndarray, pa.ListArray]:
    """Each text's sum over the runs in ``table``, and its other runs with their counts."""
    sums, sizes, others, times = [], [], [], []
    for some in pieces(iter(texts), SCORED):
        keys, starts = text_keys(some, order)
        place = table.find(keys)
        sums.append(np.add.reduceat(logs[place], starts))
        left = np.flatnonzero(place == len(logs) - 1)
        text, run = np.searchsorted(starts, left, "right") - 1, keys[left]
        by = np.lexsort((run, text))
        text, run = text[by], run[by]
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (run[1:] != run[:-1]))[:len(run)])
        others.append(run[first].view(np.int64))
        times.append(np.diff(np.append(first, len(run))))
        sizes.append(np.bincount(text[first], minlength=len(some)))
    sums, sizes, others, times = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((sums, float), (sizes, int), (others, int), (times, int)))
    runs = pa.StructArray.from_arrays([pa.array(others), pa.array(times)], names=["run", "n"])
    return sums, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), runs)


def text_scores(df: DataFrame, key: str, text: str, training: DataFrame, order: int = ORDER, run_bits: int = RUN_BITS) -> DataFrame:
    """How well ``training`` predicts each row's text: (``key``, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the byte model's log10 probability of the whole text and its end.  ``base_score`` is that of
    the word model, whose counts are raised by one; ``n_tokens`` counts the text's words and its end,
    ``n_known`` those that occur in training.  A null text is an empty one.  Rows are scored on their own,
    repeated ones and those with null keys too.
    """
    runs = landed(run_counts(training, text, order), "ppm_runs")
    short = short_contexts(runs, order)
    all_runs = runs.agg(F.sum("n")).first()[0] or 0
    often = runs.where(F.col("n") * (1 << run_bits) >= all_runs).select("run", F.log10((2 * F.col("n") - 1) / (2 * F.col("total"))).alias("log")).toArrow()
    frequent_runs = Table(often["run"].to_numpy().astype(np.uint64)), np.append(often["log"].to_numpy(), 0.0)
    vocabulary = landed(word_counts(training, text), "ppm_words")
    size, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    frequent = vocabulary.where(F.col("count") * (1 << WORD_BITS) >= total).toArrow()
    floor = math.log10(total + size + 1)
    known = {w.as_py(): math.log10(n.as_py() + 1) - floor for w, n in zip(frequent["word"], frequent["count"], strict=True)}
    shared = df.sparkSession.sparkContext.broadcast((frequent_runs, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, logs), known = shared.value
        for batch in batches:
            texts = _texts(batch, 1)
            tokens, hits, base, others, times, ends = [], [], [], [], [], [0]
            for found in map(words, texts):
                seen, value = 0, 0.0
                for word, n in found.items():
                    if (x := known.get(word)) is None:
                        others.append(word)
                        times.append(n)
                    else:
                        seen += n
                        value += n * x
                tokens.append(found.total())
                hits.append(seen)
                base.append(value)
                ends.append(len(others))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(others, pa.binary()), pa.array(times, pa.int64())], names=["word", "n"]))
            sums, rare_runs = known_runs(texts, table, logs, order)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(hits, pa.int64()), pa.array(base, pa.float64()), pa.array(sums), rare, rare_runs],
                names=["key", "n_tokens", "hits", "base", "known_score", "rare", "rare_runs"])

    kind = df.schema[key].dataType.simpleString()
    scored = df.select(F.col(key).alias("key"), F.col(text).cast("binary")).mapInArrow(
        score, f"key {kind}, n_tokens long, hits long, base double, known_score double, "
               "rare array<struct<word: binary, n: long>>, rare_runs array<struct<run: long, n: long>>")
    scored = landed(scored.withColumn("row", F.monotonically_increasing_id()), "ppm_scores")
    times = F.coalesce("count", F.lit(0))
    rare = scored.select("row", F.inline("rare")).join(vocabulary, "word", "left").select(
        "row", F.when(times > 0, F.col("n")).otherwise(0).alias("hits"), (F.col("n") * (F.log10(times + 1) - floor)).alias("base"), F.lit(0.0).alias("score"))
    rare_runs = run_scores(scored.select("row", F.inline("rare_runs")), runs, short, order).select(
        "row", F.lit(0).cast("long").alias("hits"), F.lit(0.0).alias("base"), "score")
    more = rare.unionByName(rare_runs).groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("hits", "base", "score")))
    return scored.drop("rare", "rare_runs").join(more, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("hits") + F.coalesce("more_hits", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("known_score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    out = held_out("doc_id", 7, 2)
    scores = text_scores(docs, "doc_id", "text", docs.where(~out))
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
