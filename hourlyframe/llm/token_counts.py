"""Token counts of whole texts for a SentencePiece model, without encoding every word again.

No piece of such a model crosses from a word to the space that follows it, so a text's count is the
sum over its pre-tokens: runs of spaces with the word behind them.  Lengths come from two tiers.  A
table of the corpus's most frequent pre-tokens is broadcast; all others are encoded once per worker
and kept in a bounded cache.  Pre-tokens themselves are never shuffled: to find the frequent ones,
each task sends at most ``SUMMARY`` of them with their counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Entries of the broadcast table, rows a task sends towards it, and pre-tokens a worker keeps besides.
FREQUENT = 1 << 16
SUMMARY = 1 << 13
CACHE = 1 << 19
#: Longer pre-tokens are hardly ever seen again and not kept.
LONGEST = 48

_UNIT = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first space, which the encoder puts back.

    The sign that stands for a space in the model's pieces is one wherever it comes from.
    """
    text = text.replace("▁", " ")
    units = text.split(" ")
    return [u[1:] for u in _UNIT.findall(" " + text)] if "" in units else units


def splits_at_spaces(model: SentencePieceProcessor) -> bool:
    """Whether the model's counts add up over pre-tokens: spaces are kept and no piece holds one after a letter."""
    inner = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.vocab_size()))
    return not inner and "".join(model.encode(" a  b ", out_type=str)) == "▁▁a▁▁b▁"


class Lengths(dict):
    """Pre-token to token count: the given table, and a bounded number of others encoded when first met."""

    def __init__(self, model: SentencePieceProcessor, frequent: dict[str, int]):
        super().__init__(frequent)
        self.model, self.frequent = model, frequent

    def __missing__(self, unit: str) -> int:
        count = len(self.model.encode(unit)) if unit else len(self.model.encode("a ")) - len(self.model.encode("a"))
        if len(unit) <= LONGEST:
            if len(self) >= len(self.frequent) + CACHE:
                self.clear()
                self.update(self.frequent)
            self[unit] = count
        return count


def counter(proto: bytes, frequent: dict[str, int]) -> Callable[[str | None], int]:
    """A function that counts the tokens of a text (null: none)."""
    model = SentencePieceProcessor(model_proto=proto)
    if not splits_at_spaces(model):
        return lambda text: len(model.encode(text or ""))
    lengths = Lengths(model, frequent)
    return lambda text: sum(map(lengths.__getitem__, pre_tokens(text))) if text else 0


def frequent_lengths(texts: DataFrame, proto: bytes) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens of all texts; at most ``FREQUENT`` entries."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(u for u in pre_tokens(text.as_py() or "") if len(u) <= LONGEST)
                if len(seen) > CACHE:
                    seen = Counter(dict(seen.most_common(CACHE // 2)))
        top = seen.most_common(SUMMARY)
        yield pa.RecordBatch.from_pydict({"unit": pa.array([u for u, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    top = (texts.mapInArrow(summarise, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "unit").limit(FREQUENT).toPandas()["unit"].tolist())
    lengths = Lengths(SentencePieceProcessor(model_proto=proto), {})
    return {unit: lengths[unit] for unit in top}


def with_token_counts(df: DataFrame, text: str, model_path: str, name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of ``text``, without begin, end or added special tokens.

    A null or empty text has none; special tokens' strings inside a text are ordinary text.  A very long text is
    split into pre-tokens at once; repeated rows get the same count, and an empty table gives an empty one.  A
    column already named ``name`` is replaced.  ``model_path`` is read once, here, and sent to the workers.
    """
    with open(model_path, "rb") as f:
        proto = f.read()
    frequent = {}
    if splits_at_spaces(SentencePieceProcessor(model_proto=proto)):
        frequent = frequent_lengths(df.select(F.col(text)), proto)
    shared = df.sparkSession.sparkContext.broadcast((proto, frequent))

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(*shared.value)
        for texts in columns:
            yield pa.array((tokens(t.as_py()) for t in texts), pa.int64())

    return df.withColumn(name, F.arrow_udf(count, "long")(F.col(text)))


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens.

    The model defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, "text", model_path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
