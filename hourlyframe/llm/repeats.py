"""Removal of long passages that occur more than once, inside a text or across texts.

A byte goes if any string of ``length`` bytes over it also starts somewhere else.  Comparing every
string with every other would sort as many suffixes as there are bytes, so texts are first cut into
segments.  Every string picks its anchor, the place in it whose next bytes hash lowest; equal strings
pick the same anchor.  A segment is a run of strings with one anchor, and three cases remain:

* the whole segment occurs again: all its strings are repeated;
* nothing else has the anchor's bytes: none is;
* other segments share the anchor's bytes but not all the rest: the suffixes at these anchors are
  sorted forwards and backwards, and two strings are equal if they are equal on both sides.

Suffixes are sorted by deep-shallow sorting: a multikey sort looks at the first ``SHALLOW`` bytes, and
blind tries order the groups that are still alike, which share long prefixes.  An anchor with more
than ``CROWD`` different segments around it, such as the end of a header that very many texts share,
is not gathered in one task: its strings are counted by hash, spread over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.llm.landing import landed

LENGTH = 400
SHALLOW = 16
CROWD = 4096
#: A segment that more than this share of all segments equals is told to every task; there can't be more than its inverse.
HOT = 1 / (1 << 13)
#: Rows sorted together; a larger group of segments is never split.
CHUNK = 20_000

KEY = ["text_hash", "text_crc"]
_MIX = 0x9E3779B97F4A7C15
_PLACE = np.uint64(0xFFFFFF)
_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def segments(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash at the anchor, anchor, first string, last string) of every segment of a text's bytes."""
    gram = 1 << max(0, (length // 3).bit_length() - 1)
    width, count = length - gram + 1, len(text) - length + 1
    hashes, size, factor = _CODES[text], 1, _MIX
    while size < gram:  # the hash of twice as many bytes from two neighbours
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, (factor * factor + 2) % (1 << 64)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(_MIX)
    lowest = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    size = 1
    while size * 2 <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), size * 2
    lowest = np.minimum(lowest[:count], lowest[width - size:width - size + count])
    place = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes[place[first]], place[first], first, np.append(first[1:], count) - 1


def all_segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``segments`` of a text of any size, taken a piece at a time so that memory stays bounded."""
    step = 1 << 18
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(text) - length + 1, step):
        hashes, *places = segments(data[start:start + step + length - 1], length)
        yield hashes, *(p + start for p in places)


def blind_trie_order(strings: list[int], width: int) -> tuple[list[int], list[int]]:
    """The order of strings of ``width`` bytes, given as big-endian integers, and the bytes each shares with the one before.

    A node is [shared bytes, {next byte: child}], a leaf the place of a string.  A new string walks down
    by single bytes, is compared in full with one leaf only, and is hung in where the two part.
    """

    def byte(s: int, at: int) -> int:
        return s >> 8 * (width - 1 - at) & 255

    equal: dict[int, list[int]] = {}
    for i, s in enumerate(strings):
        equal.setdefault(s, []).append(i)
    root: list | int = 0
    for s, (i, *_) in list(equal.items())[1:]:
        node = root
        while isinstance(node, list):
            child = node[1].get(byte(s, node[0]))
            node = next(iter(node[1].values())) if child is None else child
        near = strings[node]
        shared = width - ((s ^ near).bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, list) and node[0] < shared:
            above, node = node, node[1][byte(s, node[0])]
        if isinstance(node, list) and node[0] == shared:
            node[1][byte(s, shared)] = i
            continue
        fork = [shared, {byte(near, shared): node, byte(s, shared): i}]
        if above is None:
            root = fork
        else:
            above[1][byte(s, above[0])] = fork
    order, shares, stack = [], [], [(root, 0)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, list):
            first, *others = [node[1][b] for b in sorted(node[1])]
            stack += [(c, node[0]) for c in reversed(others)] + [(first, shared)]
        else:
            same = equal[strings[node]]
            order += same
            shares += [shared] + [width] * (len(same) - 1)
    return order, shares


def deep_shallow_order(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of strings, zero-padded to ``width`` bytes, and the bytes each shares with the one before."""
    padded = [s[:width].ljust(width, b"\0") for s in strings]
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in padded), ">u8").reshape(-1, SHALLOW // 8)
    order, alike = np.arange(len(padded)), np.zeros(len(padded), np.int64)
    for word in heads.T.astype(np.uint64):  # multikey sort: what is alike so far is ordered by its next bytes
        order = order[np.lexsort((word[order], alike))]
        new = np.diff(word[order], prepend=word[order[:1]]) != 0
        alike = np.cumsum(new | (np.diff(np.sort(alike), prepend=0) != 0))
    numbers = [int.from_bytes(padded[i], "big") for i in order]
    shares = np.zeros(len(order), np.int64)
    starts = np.flatnonzero(np.diff(alike, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True):
        if b - a > 1:
            inner, shares[a:b] = blind_trie_order(numbers[a:b], width)
            order[a:b] = order[a:b][inner]
            numbers[a:b] = [numbers[a + i] for i in inner]
        if a:
            shares[a] = width - ((numbers[a] ^ numbers[a - 1]).bit_length() + 7) // 8
    return order, shares


def strings_seen_twice(contents: list[bytes], anchors: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, int]]:
    """For every distance from string start to anchor: the segments whose string there equals another segment's."""
    strings = np.array([len(c) for c in contents]) - length + 1
    reach = int(anchors.max())
    after, after_shares = deep_shallow_order([c[a:] for c, a in zip(contents, anchors, strict=True)], length)
    before, before_shares = deep_shallow_order([c[:a][::-1] for c, a in zip(contents, anchors, strict=True)], max(reach, 1))
    left, right = np.empty(len(contents), np.int64), np.empty(len(contents), np.int64)
    for distance in range(reach + 1):
        has = np.flatnonzero((anchors >= distance) & (anchors - distance < strings))
        if len(has) > 1:
            left[before] = np.cumsum(before_shares < distance)
            right[after] = np.cumsum(after_shares < length - distance)
            _, kind, count = np.unique(left[has] * (len(contents) + 1) + right[has], return_inverse=True, return_counts=True)
            yield has[count[kind] > 1], distance


def _table(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: np.concatenate(v) if v else np.array([], np.int64) for k, v in columns.items()})


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(text_hash, text_crc, text) to one row per segment."""
    names = ("text_hash", "text_crc", "gram", "content", "anchor", "first", "last")
    for batch in batches:
        out: dict[str, list] = {n: [] for n in names}
        for key, crc, value in zip(*batch.columns, strict=True):
            text = value.as_py() or b""
            for gram, anchor, first, last in all_segments(text, length):
                content = [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)]
                ids = np.full((2, len(gram)), [[key.as_py()], [crc.as_py()]], np.int64)
                row = (*ids, gram.view(np.int64), np.array(content, np.uint64).view(np.int64), anchor, first, last)
                for n, column in zip(names, row, strict=True):
                    out[n].append(column)
        yield _table(out)


def _sort(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Different segments, sorted by gram, to the strings of unrepeated ones that another segment holds too."""
    held: list[dict] = []

    def spans(rows: list[dict]) -> pa.RecordBatch:
        anchors = np.array([r["anchor"] - r["first"] for r in rows])
        single = np.array([r["copies"] == 1 for r in rows])
        out: dict[str, list] = {n: [] for n in (*KEY, "first", "last")}
        ids = {n: np.array([r[n] for r in rows], np.int64) for n in (*KEY, "anchor")}
        at = [(m[single[m]], d) for m, d in strings_seen_twice([r["bytes"] for r in rows], anchors, length)]
        if at:
            row = np.concatenate([m for m, _ in at])
            start = ids["anchor"][row] - np.repeat([d for _, d in at], [len(m) for m, _ in at])
            order = np.lexsort((start, row))
            row, start = row[order], start[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            last = np.append(first[1:], len(row)) - 1 if len(row) else first
            for n, column in zip(out, (*(ids[k][row[first]] for k in KEY), start[first], start[last]), strict=True):
                out[n].append(column)
        return _table(out)

    for batch in batches:
        for row in batch.to_pylist():
            if len(held) >= CHUNK and row["gram"] != held[-1]["gram"]:
                yield spans(held)
                held = []
            held.append(row)
    if held:
        yield spans(held)


def _hash_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Segments to one row for each of their strings, with 128 bits of hash."""
    for batch in batches:
        for row in batch.to_pylist():
            starts = np.arange(row["first"], row["last"] + 1)
            digests = [xxhash.xxh3_128_digest(row["bytes"][i:i + length]) for i in range(len(starts))]
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            ids = {n: np.full(len(starts), row[n], np.int64) for n in (*KEY, "copies")}
            yield pa.RecordBatch.from_pydict({**ids, "first": starts, "high": high, "low": low})


def _text_key(text: Column) -> list[Column]:
    """96 bits that stand for a text: copies share them, different texts don't."""
    return [F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_crc")]


def repeated_spans(df: DataFrame, text: str, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(text_hash, text_crc, spans) of every text that has repeated strings; spans are their (first, last) starts."""
    bytes_ = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = df.select(*_text_key(bytes_), bytes_.alias("text"))
    found = landed(texts.mapInArrow(lambda b: _cut(b, length), "text_hash long, text_crc long, gram long, content long, "
                                    "anchor long, first long, last long"), "repeats_segments")
    # Summaries are written before they are joined: Spark splits a very frequent key only between two plain shuffles.
    grams = landed(found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
                   .where("n > 1").drop("n"), "repeats_grams")
    shared = landed(found.join(grams, "gram"), "repeats_shared")

    at = F.struct(*KEY, "anchor", "first", "last")
    kinds = landed(shared.where("mixed").groupBy("gram", "content").agg(F.count("*").alias("copies"), F.min(at).alias("at"))
                   .select("gram", "content", "copies", "at.*"), "repeats_kinds")
    crowds = kinds.groupBy("gram").agg((F.count("*") > crowd).alias("crowded"))
    content = F.substring("text", F.col("first").cast("int") + 1, (F.col("last") - F.col("first")).cast("int") + length)
    pieces = landed(texts.join(kinds.join(crowds, "gram"), KEY).select(*kinds.columns, "crowded", content.alias("bytes"))
                    .dropDuplicates(["gram", "content"]), "repeats_pieces")
    spans = "text_hash long, text_crc long, first long, last long"
    sorted_ = (pieces.where("not crowded").repartition("gram").sortWithinPartitions("gram").mapInArrow(lambda b: _sort(b, length), spans))
    strings = pieces.where("crowded").mapInArrow(
        lambda b: _hash_strings(b, length), "text_hash long, text_crc long, copies long, first long, high long, low long")
    again = strings.groupBy("high", "low").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = strings.where("copies = 1").join(again, ["high", "low"], "left_semi").select(*KEY, "first", F.col("first").alias("last"))

    mixed, hot = shared.where("mixed"), F.col("copies") > HOT * shared.count()
    frequent = F.broadcast(kinds.where(hot & (F.col("copies") > 1)).select("gram", "content"))
    repeated = kinds.where(~hot & (F.col("copies") > 1)).select("gram", "content")
    content_key = ["gram", "content"]
    whole = [shared.where("not mixed"), mixed.join(frequent, content_key, "left_semi"),
             mixed.join(frequent, content_key, "left_anti").join(repeated, content_key, "left_semi")]
    every = reduce(DataFrame.union, [w.select(*KEY, "first", "last") for w in whole]).union(sorted_).union(counted).distinct()
    return every.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _keep(text: pa.Array, spans: pa.Array, length: int) -> pa.Array:
    kept, removed, runs = [], [], []
    for value, found in zip(text, spans, strict=True):
        data, parts, at, gone, n = value.as_py(), [], 0, 0, 0
        end = -1
        for s in sorted((s["first"], s["last"] + length) for s in found.as_py() or ()):
            if s[0] > end:  # a new run; what lies before it stays
                n += 1
                parts.append(data[at:s[0]])
                gone += s[1] - s[0]
                at = end = s[1]
            elif s[1] > end:
                gone += s[1] - end
                at = end = s[1]
        parts.append(data[at:])
        kept.append(b"".join(parts))
        removed.append(gone)
        runs.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      names=["kept", "n_removed", "n_spans"])


def without_repeats(df: DataFrame, text: str, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``df`` with ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans`` (runs of removed bytes).

    Strings are judged on the input, so all copies of a passage go, the first included.  Texts shorter
    than ``length`` and null texts lose nothing; repeated rows count as copies of each other; an empty table gives an empty one; columns
    already named like an added one are replaced.  Bytes are removed wherever strings end, which can be
    inside a character.
    """
    bytes_ = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    row = F.struct(*[c for c in df.columns if c not in ("kept", "n_removed", "n_spans")]).alias("row")
    keyed = df.select(*_text_key(bytes_), row)
    joined = keyed.join(landed(repeated_spans(df, text, length, crowd), "repeats_spans"), KEY, "left")
    keep = F.arrow_udf(lambda t, s: _keep(t, s, length), "kept binary, n_removed long, n_spans long")
    value = F.coalesce(F.col("row")[text].cast("binary"), F.lit(b""))
    return joined.withColumn("cut", keep(value, "spans")).select("row.*", "cut.*")


def cut_repeats(df: DataFrame, text: str, length: int = LENGTH) -> DataFrame:
    """``df`` with what ``without_repeats`` keeps of ``text``; a character that a cut splits goes as a whole."""

    def decode(kept: pa.Array) -> pa.Array:
        return pa.array([None if k is None else k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())

    rows = df.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    cut = without_repeats(rows, "text", length)
    new = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.arrow_udf(decode, "string")(F.when(F.col("n_removed") > 0, F.col("kept"))))
    return cut.select(*[new.alias(c) if c == text else F.col("doc")[c].alias(c) for c in df.columns])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once passages of 400 bytes and more that occur again are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    cut = without_repeats(docs, "text")
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
