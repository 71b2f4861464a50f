"""Language identification with a small recurrent network over bytes.

Two gated recurrent layers read a text's bytes, one forwards and one backwards.  Together they label
every position with a probability for each language; a text's probabilities are the means over its
positions.  The network is trained here, in numpy, by backpropagation through time on a bounded
sample of labelled texts.  Texts are read in pieces of ``PIECE`` bytes with a fresh state each, in
training as in use, so that many pieces advance together and a text can have any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECE = 128
#: Size of each layer's state, and labelled pieces a language gives to the training sample at most.
STATE = 8
SAMPLE = 1000
STEPS = 350
#: Pieces that advance together; their arrays fit in a core's cache.
BLOCK = 2048
UNKNOWN = "und"

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Layer:
    """One direction: ``inputs`` (3 * state, 256) holds a column for each byte, ``weights`` (3 * state, state).

    The first two thirds of the rows are the update and reset gates, clipped to 0 and 1, the last the candidate.
    """

    inputs: np.ndarray
    weights: np.ndarray

    def step(self, byte: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
        n = len(state)
        given = np.take(self.inputs, byte, axis=1, mode="clip")
        past = self.weights @ state
        gates = given[:2 * n] + past[:2 * n]
        open_ = np.clip(gates, 0, 1)
        new = np.tanh(given[2 * n:] + open_[n:] * past[2 * n:])
        if keep is not None:
            keep.append((byte, state, past[2 * n:], gates, open_, new))
        return new + open_[:n] * (state - new)

    def back(self, keep: list, errors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``weights`` from the errors of the states after each step."""
        n = len(errors[0])
        error, weights, given = np.zeros_like(errors[0]), np.zeros_like(self.weights), []
        for (_, state, past, gates, open_, new), own in zip(reversed(keep), reversed(errors), strict=True):
            error = error + own
            candidate = error * (1 - open_[:n]) * (1 - new * new)
            gate = np.concatenate([error * (state - new), candidate * past]) * ((gates > 0) & (gates < 1))
            reached = np.concatenate([gate, candidate * open_[n:]])
            weights += reached @ state.T
            given.append(np.concatenate([gate, candidate]))
            error = error * open_[:n] + self.weights.T @ reached
        bytes_ = np.concatenate([k[0] for k in reversed(keep)])
        rows = np.concatenate(given, axis=1)
        return np.stack([np.bincount(bytes_, r, 256) for r in rows]).astype(rows.dtype), weights


@dataclass
class Tagger:
    """Both layers and the output weights (languages, 2 * state + 1), the last column a constant."""

    languages: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], state: int = STATE, seed: int = 0, dtype: type = np.float32) -> Tagger:
        rng = np.random.default_rng(seed)

        def layer() -> Layer:
            inputs = rng.normal(0, 0.3, (3 * state, 256))
            inputs[:2 * state] += 0.5
            return Layer(inputs.astype(dtype), rng.normal(0, 0.3, (3 * state, state)).astype(dtype))

        return cls(languages, layer(), layer(), rng.normal(0, 0.1, (len(languages), 2 * state + 1)).astype(dtype))

    def parameters(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.weights, self.backward.inputs, self.backward.weights, self.output]

    def _states(self, layer: Layer, steps: list[np.ndarray], keep: list | None = None) -> list[np.ndarray]:
        states = [np.zeros((layer.weights.shape[1], len(steps[0])), layer.weights.dtype)]
        for byte in steps:
            states.append(layer.step(byte, states[-1], keep))
        return states[1:]

    def _positions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Probabilities (languages, pieces) at one position from the two states there."""
        n = len(first)
        scores = self.output[:, :n] @ first + self.output[:, n:-1] @ second + self.output[:, -1:]
        scores = np.exp(scores - scores.max(axis=0))
        return scores / scores.sum(axis=0)

    def gradients(self, pieces: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the positions of pieces (positions, pieces), and each parameter's gradient."""
        kept: tuple[list, list] = ([], [])
        first = self._states(self.forward, list(pieces), kept[0])
        second = self._states(self.backward, list(pieces[::-1]), kept[1])[::-1]
        n, output, loss = len(first[0]), np.zeros_like(self.output), 0.0
        errors: tuple[list, list] = ([], [])
        for a, b in zip(first, second, strict=True):
            p = self._positions(a, b)
            loss -= float(np.log(p[labels, np.arange(len(labels))] + 1e-12).sum())
            p[labels, np.arange(len(labels))] -= 1
            p /= pieces.size
            output += np.concatenate([p @ a.T, p @ b.T, p.sum(axis=1, keepdims=True)], axis=1)
            errors[0].append(self.output[:, :n].T @ p)
            errors[1].append(self.output[:, n:-1].T @ p)
        return loss / pieces.size, [*self.forward.back(kept[0], errors[0]), *self.backward.back(kept[1], errors[1][::-1]), output]

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(texts, languages) for the texts data[offsets[i]:offsets[i + 1]]; every byte counts once."""
        lengths = np.diff(offsets)
        counts = -(-lengths // PIECE)
        text = np.repeat(np.arange(len(lengths)), counts)
        start = offsets[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        size = np.minimum(PIECE, offsets[text + 1] - start)
        total = np.zeros((len(lengths), len(self.languages)))
        data = np.append(data, np.zeros(PIECE, np.uint8))
        for at in range(0, len(text), BLOCK):
            block = slice(at, at + BLOCK)
            inside = [size[block] > t for t in range(PIECE)]
            steps = [np.where(inside[t], _LOWER[data[start[block] + t]], 0) for t in range(PIECE)]
            second = self._states(self.backward, steps[::-1])[::-1]
            state, pooled = np.zeros_like(second[0]), np.zeros((len(self.languages), len(steps[0])), np.float32)
            for byte, other, real in zip(steps, second, inside, strict=True):
                state = self.forward.step(byte, state)
                pooled += self._positions(state, other) * real
            for total_of, found in zip(total.T, pooled, strict=True):
                total_of += np.bincount(text[block], found, len(lengths))
        return total / np.maximum(lengths, 1)[:, None]


def train(pieces: list[bytes], labels: list[str], steps: int = STEPS, batch: int = 64, seed: int = 0) -> Tagger:
    """A network fitted by Adam to labelled pieces of at most ``PIECE`` bytes; the same input gives the same network."""
    tagger = Tagger.fresh(sorted(set(labels)), seed=seed)
    rng = np.random.default_rng(seed)
    data = _LOWER[np.frombuffer(b"".join(p[:PIECE].ljust(PIECE, b"\0") for p in pieces), np.uint8).reshape(-1, PIECE)]
    names = {name: i for i, name in enumerate(tagger.languages)}
    wanted = np.array([names[x] for x in labels])
    mean = [np.zeros_like(p) for p in tagger.parameters()]
    square = [np.zeros_like(p) for p in tagger.parameters()]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(data), batch)
        _, gradients = tagger.gradients(data[chosen].T, wanted[chosen])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for p, g, m, s in zip(tagger.parameters(), gradients, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return tagger


def training_sample(df: DataFrame, text: str, language: str, size: int = SAMPLE) -> DataFrame:
    """(piece, label): at most ``size`` different pieces for each language, from texts and places that hashes choose.

    The texts with the lowest hashes are taken.  So that no task has to order all texts of a common language,
    those whose hash lies above twice the range that ``size`` of them should fill are left out first.
    """
    data = F.col(text).cast("binary")
    spread = F.xxhash64(text)
    start = F.pmod(spread, F.greatest(F.octet_length(text) - PIECE, F.lit(0)) + 1).cast("int") + 1
    labelled = df.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull()).select(
        F.substring(data, start, F.lit(PIECE)).alias("piece"), F.col(language).alias("label"), spread.alias("spread"))
    range_ = F.lit(2.0**65 * size) / F.approx_count_distinct("spread") - F.lit(2.0**63)
    ranges = F.broadcast(labelled.groupBy("label").agg(range_.alias("top")))  # one row a language
    low = labelled.join(ranges, "label").where("spread <= top").dropDuplicates(["label", "spread"])
    rank = F.row_number().over(Window.partitionBy("label").orderBy("spread"))
    return low.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("label", "rank").select("piece", "label")


def with_language(df: DataFrame, text: str, labelled: DataFrame, language: str) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the language of each whole text and its mean probability.

    Learns from ``text`` and ``language`` of ``labelled`` only.  A null text and one without a letter is
    ``und`` with score 0; if nothing is labelled, both are null for all others.  Of languages that are as likely the
    first by name is taken.  Every row is judged by itself, so repeated rows get the same, and an empty table gives an
    empty one.  Columns already so named are replaced.
    """
    sample = training_sample(labelled, text, language).collect()  # SAMPLE rows a language
    tagger = train([bytes(r.piece) for r in sample], [r.label for r in sample]) if sample else None
    shared = df.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = shared.value
        for texts in batches:
            lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)
            data = np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8)
            found = tagger.probabilities(data, np.concatenate([[0], np.cumsum(lengths)]))
            best = found.argmax(axis=1)
            yield pa.StructArray.from_arrays([pa.array([tagger.languages[i] for i in best], pa.string()),
                                              pa.array(np.minimum(found.max(axis=1), 1.0))], names=["lang", "score"])

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    kind = "struct<lang: string, score: double>"
    guess = F.arrow_udf(tag, kind)(F.when(readable, F.col(text).cast("binary"))) if sample else F.lit(None).cast(kind)
    return (df.withColumn("__guess", guess).withColumn("lang_pred", F.when(readable, F.col("__guess.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(readable, F.col("__guess.score")).otherwise(0.0)).drop("__guess"))


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that training leaves out, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    out = held_out("doc_id", 5, 0)
    return with_language(docs.drop("lang"), "text", docs.where(~out), "lang").select("doc_id", out.alias("held_out"), "lang_pred", "score")
