"""Byte-level BPE: texts to token ids with their places in the text, and ids back to bytes and text.

The vocabulary is a file of ranks, one base64-coded byte string and its number a line.  The tokenizers
library merges strings of characters, so each byte is written as one printable character and every way
to split a token into two others becomes a merge with that token's rank.  A text is split by the
vocabulary's pattern and every match is encoded by itself; workers keep the ids of matches they have met.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: How texts are split before they are encoded: contractions, words, numbers and signs with the space before them, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Matches that a worker keeps, their greatest length, and characters of a text that are encoded at once.
CACHE = 1 << 19
LONGEST = 48
PIECE = 1 << 20

#: A single space between two words always starts a match, so a text can be cut before it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_OUTSIDE = re.compile("[\U00010000-\U0010ffff]")


def byte_characters() -> list[str]:
    """One printable character for each byte: its own in Latin-1 if that shows, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def bpe_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges the pair whose joint token ranks lowest, and takes a match that is a token as it is."""
    signs = byte_characters()

    def written(token: bytes) -> str:
        return "".join(signs[b] for b in token)

    merges = [(written(t[:i]), written(t[i:])) for t in sorted(ranks, key=ranks.__getitem__)
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    return Tokenizer(models.BPE(vocab={written(t): i for t, i in ranks.items()}, merges=merges, ignore_merges=True))


class Matches(dict):
    """Match of the pattern to its token ids; holds what was encoded before, up to a bound."""

    def __init__(self, tokenizer: Tokenizer, known: dict[str, list[int]], pattern: str = PATTERN):
        super().__init__(known)
        self.model, self.signs = tokenizer.model, dict(enumerate(byte_characters()))
        self.find, self.split = regex.compile(pattern).findall, pre_tokenizers.Split(Regex(pattern), "isolated").pre_tokenize_str

    def __missing__(self, match: str) -> list[int]:
        ids = [t.id for t in self.model.tokenize(match.encode().decode("latin-1").translate(self.signs))]
        if len(match) <= LONGEST:
            if len(self) >= CACHE:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str, ids: array) -> None:
        """Append the ids of ``text``."""
        at = 0
        while at < len(text):
            cut = _CUT.search(text, at + PIECE) if len(text) > at + PIECE else None
            end = cut.start() if cut else len(text)
            piece = text[at:end]
            # Libraries differ in which characters outside the basic plane they know as letters; the tokenizer's view holds.
            found = [m for m, _ in self.split(piece)] if _OUTSIDE.search(piece) else self.find(piece)
            for match in found:
                ids.extend(self[match])
            at = end


def character_places(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last; tokens that share a character both span it."""
    begun = np.cumsum(np.append(0, (np.frombuffer(text, np.uint8) & 0xC0) != 0x80))  # characters begun before each byte
    ends = np.cumsum(sizes)
    starts = ends - sizes
    return begun[np.minimum(starts + 1, len(text))] - 1, begun[ends]


def _lists(values: np.ndarray, bounds: list[int], kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _id_lists(tokens: pa.ListArray) -> Iterator[list[int] | None]:
    """The arrays of ids, null ones as None and null ids as -1."""
    ids = tokens.values.fill_null(-1).to_numpy(zero_copy_only=False)
    bounds = tokens.offsets.to_pylist()
    for valid, a, b in zip(tokens.is_valid().to_pylist(), bounds, bounds[1:], strict=False):
        yield ids[a:b].tolist() if valid else None


def token_ids(text: Column, ranks_path: str, spark: SparkSession) -> Column:
    """The array of a text's token ids, without special tokens, whose strings in a text are ordinary text.

    A null or empty text has none.  ``ranks_path`` is read once, here, and sent to the workers.
    """
    shared = spark.sparkContext.broadcast((bpe_tokenizer(read_ranks(ranks_path)), {}))

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, known = shared.value
        matches = Matches(tokenizer, known)
        for texts in columns:
            ids, bounds = array("i"), [0]
            for t in texts:
                matches.encode(t.as_py() or "", ids)
                bounds.append(len(ids))
            yield _lists(np.frombuffer(ids, np.int32), bounds, pa.int32())
        known.clear()
        known.update(matches)  # the next task of this worker starts with them

    return F.arrow_udf(encode, "array<int>")(text)


def _token_table(ranks_path: str, spark: SparkSession) -> Broadcast:
    return spark.sparkContext.broadcast({i: t for t, i in read_ranks(ranks_path).items()})


def token_places(text: Column, ids: Column, ranks_path: str, spark: SparkSession) -> Column:
    """An array of (start, end) for a text and its ids: the characters of the text, from 0, that each token is about."""
    shared = _token_table(ranks_path, spark)
    result = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def locate(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, tokens in columns:
            out = []
            for t, i in zip(texts.to_pylist(), _id_lists(tokens), strict=True):
                starts, ends = character_places((t or "").encode(), np.array([len(shared.value[x]) for x in i or ()], np.int64))
                out.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            yield pa.array(out, result)

    return F.arrow_udf(locate, "array<struct<start: int, end: int>>")(text, ids)


def decoded_bytes(ids: Column, ranks_path: str, spark: SparkSession) -> Column:
    """The bytes that token ids stand for; null for a null array and for one with a null or unknown id.

    A part of a text's ids can begin or end inside a character, so these bytes need not be a text.
    """
    shared = _token_table(ranks_path, spark)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value
        for tokens in columns:
            parts = ([None] if i is None else list(map(table.get, i)) for i in _id_lists(tokens))
            yield pa.array([None if None in p else b"".join(p) for p in parts], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def token_texts(ids: Column, ranks_path: str, spark: SparkSession) -> Column:
    """The text of each token; a character split over several tokens belongs to the last of them.

    What is no character, such as half of one at either end, becomes U+FFFD, as does an unknown id; joined, the
    texts are the decoded text.  Null for a null array.
    """
    shared = _token_table(ranks_path, spark)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in columns:
            out = []
            for i in _id_lists(tokens):
                reader = codecs.getincrementaldecoder("utf-8")("replace")
                texts = [reader.decode(shared.value.get(x, b"\xff")) for x in i or ()]
                if texts:
                    texts[-1] += reader.decode(b"", final=True)
                out.append(None if i is None else texts)
            yield pa.array(out, pa.list_(pa.string()))

    return F.arrow_udf(decode, "array<string>")(ids)


def document_tokens(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes that they decode to.

    The vocabulary defaults to byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = docs.select("doc_id", token_ids(F.col("text"), ranks_path, spark).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(decoded_bytes(F.col("ids"), ranks_path, spark), 256).alias("decoded_sha256"))
