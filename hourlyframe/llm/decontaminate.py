"""Benchmark items inside texts, exact or with a few words changed.

An item is found where some stretch of a text differs from it in at most a fifth of its words, counting
words put in, left out or replaced.  Windows of the item's size are taken wherever three words in a
row are the item's own; with so few edits there always are three.  Each window is embedded by a random
walk: at every step the current word is written down, and a hash of step and word says whether to move
on.  Walks over similar texts fall into step again after an edit, so few edits make few different
places.  A window stays if it agrees with the item at all places of any of many small samples, whose
number follows from the recall aimed at, and the edits are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of an item's words that may be edited, and words in a row that then stay whole.
EDITS = 0.2
RUN = 3
#: Places in a sample, share of places that agree after the most edits allowed, and the recall aimed at.
PLACES = 3
AGREE = 0.3
RECALL = 0.99
SAMPLES = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREE**PLACES))
#: Walks, among which the samples are divided, and steps for each word.
WALKS = 6
STEPS = 3
#: Windows embedded at once, bytes of text read at once, and bytes of items that one pass looks for.
WINDOWS = 1 << 13
PIECE = 1 << 16
ITEM_BYTES = 1 << 26

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_POWERS = np.cumprod(np.full(PIECE, _MIX))
_INVERSES = np.cumprod(np.full(PIECE, np.uint64(pow(int(_MIX), -1, 1 << 64))))


def allowed_edits(words: int) -> int:
    """The most edits in an item of so many words that leave ``RUN`` words in a row whole."""
    return max(0, min(int(EDITS * words), (words - RUN + 1) // RUN))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, cut at white space; and where each text's words start, with the end."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    first, last = edges[::2], edges[1::2]
    hashes = np.zeros(len(first), np.uint64)
    for at in range(0, len(data), PIECE):  # sums of codes times rising powers; a word's share, shifted back, doesn't depend on its place
        piece = data[at:at + PIECE]
        sums = np.append(np.uint64(0), np.cumsum(_CODES[piece] * _POWERS[:len(piece)]))
        own = slice(np.searchsorted(last, at, "right"), np.searchsorted(first, at + len(piece)))
        a, b = np.maximum(first[own] - at, 0), np.minimum(last[own] - at, len(piece))
        shares = (sums[b] - sums[a]) * _INVERSES[np.minimum(a, PIECE - 1)]
        if len(a) and first[own][0] < at:  # begun in an earlier piece
            shares[:1] *= np.uint64(pow(int(_MIX), int(at - first[own][0]), 1 << 64))
        hashes[own] += shares
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX, np.searchsorted(first, np.cumsum([0, *(len(t) + 1 for t in texts)]))


def runs(hashes: np.ndarray) -> np.ndarray:
    """One hash for every ``RUN`` words in a row."""
    out = hashes[:max(0, len(hashes) - RUN + 1)].copy()
    for i in range(1, RUN):
        out = out * _MIX + hashes[i:i + len(out)]
    return out


def walk(words: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """Random walks (steps, windows) from ``start`` over the words between ``low`` and ``high``; nothing lies outside."""
    salts = np.random.default_rng(seed).integers(1, 1 << 63, steps, dtype=np.uint64)
    out, at = np.zeros((steps, len(start)), np.uint64), start.copy()
    for step, salt in enumerate(salts):
        out[step] = np.where((at >= low) & (at < high), words[np.clip(at, 0, len(words) - 1)], 0)
        at += ((out[step] ^ salt) * _MIX >> np.uint64(63)).astype(np.int64)
    return out


def fewest_edits(places: dict[int, int], size: int, words: list[int]) -> int:
    """Fewest words to put in, leave out or replace to turn an item into a part of ``words``.

    ``places`` has a bit for each place of a word in the item; a column of the edit table is two numbers.
    """
    mask, top = (1 << size) - 1, 1 << size - 1
    up, down, edits, best = mask, 0, size, size
    for word in words:
        same = places.get(word, 0)
        across = ((same & up) + up ^ up) | same
        more, less = down | ~(across | up) & mask, up & across
        edits += bool(more & top) - bool(less & top)
        best = min(best, edits)
        more, less, kept = more << 1 & mask, less << 1 & mask, same | down
        up, down = less | ~(kept | more) & mask, more & kept
    return best


@dataclass
class Items:
    """Benchmark items, ready to be looked for: their words, runs, and walks at the sampled places."""

    ids: list[int]
    texts: list[bytes]

    def __post_init__(self) -> None:
        words, bounds = word_hashes(self.texts)
        self.sizes = np.diff(bounds)
        self.edits = np.array([allowed_edits(n) for n in self.sizes.tolist()], np.int64)
        self.places: list[dict[int, int]] = []
        for a, b in zip(bounds, bounds[1:], strict=False):
            places: dict[int, int] = {}
            for i, w in enumerate(words[a:b].tolist()):
                places[w] = places.get(w, 0) | 1 << i
            self.places.append(places)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        whole = np.flatnonzero(np.arange(len(words)) + RUN <= bounds[owner + 1])
        keys = runs(words)[whole]
        order = np.argsort(keys, kind="stable")
        self.runs, first = np.unique(keys[order], return_index=True)
        self.run_bounds = np.append(first, len(keys))
        self.run_item, self.run_place = owner[whole][order], (whole - bounds[owner[whole]])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.runs >> np.uint64(44)] = True
        shares = np.random.default_rng(5).random((WALKS, -(-SAMPLES // WALKS), PLACES))
        steps = STEPS * int(self.sizes.max(initial=0))
        walks = [walk(words, bounds[:-1], bounds[:-1], bounds[1:], steps, seed) if len(words) else None for seed in range(WALKS)]
        # Only steps at which the item's own walk is still inside it say anything.
        inside = np.stack([(w != 0).sum(axis=0) for w in walks]) if len(words) else np.zeros((WALKS, len(self.sizes)), np.int64)
        self.sampled = (shares * inside.T[:, :, None, None]).astype(np.int64)
        self.walked = [w[self.sampled[:, i], np.arange(len(self.sizes))[:, None, None]] if len(words) else None for i, w in enumerate(walks)]

    def alike(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which windows, from ``start`` in the texts between ``low`` and ``high``, agree with their item in some sample."""
        out = np.zeros(len(item), bool)
        for seed in range(WALKS):
            walked = walk(words, start, np.maximum(low, start), np.minimum(high, start + self.sizes[item]), STEPS * int(self.sizes[item].max()), seed)
            there = walked[self.sampled[item, seed], np.arange(len(item))[:, None, None]]
            out |= (there == self.walked[seed][item]).all(axis=2).any(axis=1)
        return out

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text, (place of the item in ``ids``, edits, first word of the window) of every item in it."""
        words, bounds = word_hashes(texts)
        keys = runs(words)
        near = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.runs, keys[near]), max(0, len(self.runs) - 1))
        hit = self.runs[at] == keys[near] if len(self.runs) else np.zeros(0, bool)
        near, at = near[hit], at[hit]
        text = np.searchsorted(bounds, near, "right") - 1
        inside = near + RUN <= bounds[text + 1]
        near, at, text = near[inside], at[inside], text[inside]
        times = self.run_bounds[at + 1] - self.run_bounds[at]
        entry = np.repeat(self.run_bounds[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        windows = np.unique(np.stack([np.repeat(text, times), self.run_item[entry], np.repeat(near, times) - self.run_place[entry]]), axis=1)
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        for i in range(0, windows.shape[1], WINDOWS):
            text, item, start = windows[:, i:i + WINDOWS]
            low, high = bounds[text], bounds[text + 1]
            alike = self.alike(words, item, start, low, high)
            for t, n, s, a, b in zip(*(x[alike].tolist() for x in (text, item, start, low, high)), strict=True):
                size, most = int(self.sizes[n]), int(self.edits[n])
                if found[t].get(n, (size, 0))[0] == 0:
                    continue
                edits = fewest_edits(self.places[n], size, words[max(a, s - most):min(b, s + size + most)].tolist())
                if edits <= most and edits < found[t].get(n, (size, 0))[0]:
                    found[t][n] = (edits, max(0, s - a))
        return [[(n, *x) for n, x in sorted(f.items())] for f in found]


def benchmark_matches(text: Column, items: DataFrame, item_id: str, item_text: str) -> Column:
    """An array of (item, edits, word) for each text: the items in it, their edited words, and where the window starts.

    Items of fewer than ``RUN`` words, null and empty ones are in no text, and a null text holds none;
    items of fewer than seven words have to occur unchanged.  Equal items are each reported.
    Of windows with equally few edits the first counts, and texts of any length are searched whole.  Without items the
    array is empty.  ``items`` is read
    a part at a time, each of at most ``ITEM_BYTES`` or a single item.
    """
    result = "array<struct<item: long, edits: int, word: long>>"
    type_ = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("word", pa.int64())]))

    def look_for(part: list) -> Column:
        shared = items.sparkSession.sparkContext.broadcast(part)

        def look(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = Items([i for i, _ in shared.value], [t for _, t in shared.value])
            for texts in columns:
                found = []
                held, size = [], 0
                for t in (*texts, None):
                    if t is None or size >= 16 * PIECE:
                        found += known.find(held) if held else []
                        held, size = [], 0
                    if t is not None:
                        held.append(t.as_py() or b"")
                        size += len(held[-1])
                yield pa.array([[{"item": known.ids[n], "edits": e, "word": w} for n, e, w in f] for f in found], type_)

        return F.arrow_udf(look, result)(text.cast("binary"))

    parts, part, size = [], [], 0
    rows = items.select(F.col(item_id).cast("long"), F.col(item_text).cast("binary")).where(F.size(F.split(F.trim(item_text), r"\s+")) >= RUN)
    for i, t in rows.toLocalIterator():
        if part and size + len(t) > ITEM_BYTES:
            parts.append(look_for(part))
            part, size = [], 0
        part.append((i, bytes(t)))
        size += len(t)
    parts += [look_for(part)] if part else []
    return F.concat(*parts) if parts else F.array().cast(result)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, item_id, edits, word) for every benchmark item that a document holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = benchmark_matches(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found")).withColumnRenamed("item", "item_id")
