"""Document quality by a factorisation machine over hashed words and structure.

Besides a weight per feature the model has a short vector per feature; every
pair of features interacts through the product of their vectors.  The sum over
all pairs equals half the difference between the square of the sum and the sum
of the squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

import math
import operator
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Memo, held_out, read_documents
from quarry.llm.labelled import labelled_sample
from quarry.session import table_path

BUCKETS = 1024
UPPER, DIGITS, LETTERS, BLANKS = (bytes(c for c in range(128) if f(chr(c))) for f in (str.isupper, str.isdigit, str.isalpha, str.isspace))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-")
STATISTICS = 12


class Features:
    """Rows of features: structure statistics, then the shares of the hashed words."""

    def __init__(self) -> None:
        self.buckets = Memo(lambda w: zlib.crc32(w.encode()) % BUCKETS)

    def row(self, text: str) -> np.ndarray:
        words, raw = text.split(), text.encode()
        n, size = max(1, len(words)), max(1, len(raw))
        share = lambda kind: 1 - len(raw.translate(None, kind)) / size
        out = np.zeros(STATISTICS + BUCKETS, "f4")
        out[:STATISTICS] = (
            1.0 if words else 0.0, math.log1p(size) / 10, len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n,
            share(UPPER), share(DIGITS), share(LETTERS), share(BLANKS), min(1.0, 10 * share(MARKS)), min(1.0, text.count("\n") / n),
            min(2.0, size / n / 10), max(map(len, words), default=0) ** 0.5 / 100)
        if words:
            out[STATISTICS:] = np.bincount(np.fromiter(map(self.buckets.__getitem__, words), "i8", len(words)), minlength=BUCKETS) / n
        return out

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        return np.stack([self.row(t or "") for t in texts])


class FactorisationMachine:
    """Weights ``w``, vectors ``v`` and bias ``b`` over standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, rank: int, seed: int = 7):
        self.mean, self.scale, self.b = mean, scale, 0.0
        self.w = np.zeros(len(mean), "f4")
        self.v = np.random.default_rng(seed).normal(0, 0.01, (len(mean), rank)).astype("f4")

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.standard(x)), -30, 30)))

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) * self.scale, -5, 5)

    def margin(self, z: np.ndarray) -> np.ndarray:
        return self.b + z @ self.w + 0.5 * (np.square(z @ self.v).sum(1) - np.square(z) @ np.square(self.v).sum(1))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rank: int = 6, steps: int = 300, rate: float = 0.02, decay: float = 2e-3) -> FactorisationMachine:
        """Logistic loss with equal weight for both classes, minimised by Adam over all rows."""
        spread = x.std(0)
        scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0).astype("f4")
        scale[STATISTICS:] /= math.sqrt(BUCKETS) / 4  # all words together weigh about as much as the structure
        m = cls(x.mean(0), scale, rank)
        z, one = m.standard(x), y == 1
        weight = np.where(one, 0.5 / max(1, one.sum()), 0.5 / max(1, (~one).sum()))
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (m.w, m.v)]
        for t in range(1, steps + 1):
            g = ((1 / (1 + np.exp(-np.clip(m.margin(z), -30, 30))) - y) * weight).astype("f4")
            m.b -= rate * float(g.sum()) * 10
            zv = z @ m.v
            slopes = (z.T @ g + decay * m.w, z.T @ (g[:, None] * zv) - (np.square(z).T @ g)[:, None] * m.v + decay * m.v)
            for p, s, (first, second) in zip((m.w, m.v), slopes, state):
                first += 0.1 * (s - first)
                second += 0.001 * (s * s - second)
                p -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        return m


def learn_quality(spark: SparkSession, docs: DataFrame, base: str, per_class: int = 3000) -> FactorisationMachine | None:
    """Model fitted to at most ``per_class`` labelled documents of each kind; None if only one kind is known."""
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for b in batches:
            if len(b):
                rows = [r.tobytes() for r in features.matrix(b["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([b["label"], pa.array(rows, pa.binary())], names=["label", "x"])

    sample = labelled_sample(docs, spark.read.parquet(table_path(base, "labels")), "quality", per_class)
    rows = sorted((r.label, bytes(r.x)) for r in sample.mapInArrow(featured, "label int, x binary").collect())
    if len({label for label, _ in rows}) < 2:
        return None
    return FactorisationMachine.fit(np.stack([np.frombuffer(x, "f4") for _, x in rows]), np.array([label for label, _ in rows], "f4"))


def score_quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """``docs`` with ``score``, the likelihood (0 to 1) that a document is good, from its whole text.

    A null text scores as an empty one.  Without a model every score is 0.5.
    Every row and column stays; a column named ``score`` is replaced.
    """
    kept = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for b in batches:
            texts, scores = b["text"].to_pylist(), []
            for at in range(0, len(texts), 512):
                part = texts[at:at + 512]
                scores += [0.5] * len(part) if model is None else model.score(features.matrix(part)).tolist()
            yield b.append_column("score", pa.array(scores, pa.float64()))

    schema = ", ".join(f"`{n}` {t}" for n, t in kept.dtypes)
    return kept.mapInArrow(scored, f"{schema}, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every stored document, with the fifth that the model never saw marked."""
    docs = read_documents(spark, base).select("doc_id", "text")
    scored = score_quality(docs, learn_quality(spark, docs, base))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
