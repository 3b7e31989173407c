"""Score texts for toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: one of ordinary
text, and one that adds the word beginnings typical of toxic text. A window
with such words compresses to fewer bytes with the second. The gains of all
windows of a text, weighed by a calibrated logistic function, give its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .compression import compressor, windows
from .samples import labelled_texts

WINDOW_BYTES = 80
ORDINARY_BYTES = 20_000
SEARCH_LOG = 6
STEM_CHARS = range(4, 12)
MIN_DEVIATIONS = 5.0
MAX_TOXIC_STEMS = 2_000
SAMPLE_PER_LABEL = 3_000
SAMPLE_CHARS = 8_000
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the weights of the logistic function (the bias first)."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _plain(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode()


def _stems(text: str) -> set[str]:
    """Beginnings of the text's words, each with the space before it; a whole word ends with a space."""
    words = {f" {w} " for w in WORD.findall(text.lower())}
    return {w[: n + 1] for w in words for n in STEM_CHARS if len(w) > n}


def toxic_stems(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Stems in far more toxic texts than chance allows, the most telling first, longest forms only."""
    seen, usual = Counter(), Counter()
    for text in toxic:
        seen.update(_stems(text))
    for text in ordinary:
        usual.update(_stems(text))
    n, m = max(len(toxic), 1), max(len(ordinary), 1)

    def deviations(stem: str) -> float:
        share = (seen[stem] + usual[stem]) / (n + m)
        return (seen[stem] / n - usual[stem] / m) / math.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)

    ranked = sorted(((deviations(s), s) for s, k in seen.items() if k >= 3), reverse=True)
    telling = [s for z, s in ranked if z >= MIN_DEVIATIONS][:MAX_TOXIC_STEMS]
    inner = {s[:n] for s in telling for n in range(1, len(s))}
    return [s for s in telling if s not in inner]


def _gains(data: bytes, ordinary, toxic) -> list[float]:
    """How much the toxic dictionary gains: per window on average, above one byte, share of clear gains, three largest."""
    gain = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(data, WINDOW_BYTES)] or [0])
    return [gain.mean(), np.maximum(gain - 1, 0).mean(), (gain >= 3).mean(), np.sort(gain)[-3:].sum() / 10]


def _logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression with a slight ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (labels - p) - ridge @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _contents(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    base = b" ".join(_plain(t[200:600]) or _plain(t) for t in ordinary[:200])[:ORDINARY_BYTES]
    # The stems come first, so that ordinary text lies equally far back in both.
    return base, "".join(reversed(toxic_stems(toxic, ordinary))).encode() + base


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels.toxic`` (1 or 0) on a sample bounded by ``SAMPLE_PER_LABEL`` texts per label.

    The sample takes the lowest hashes of ``doc_id``; texts longer than ``SAMPLE_CHARS``
    give passages spread over their whole length. Weights are fitted on a third of it with dictionaries
    from the other two thirds; the final dictionaries use all of it.
    Without labelled texts of both kinds every text scores 0.
    """
    sample = labelled_texts(docs, labels, "toxic", SAMPLE_PER_LABEL, SAMPLE_CHARS)
    texts = sample.zeros, sample.ones
    if not texts[0] or not texts[1]:
        return ToxicityModel(b"", b"", (-30.0, 0.0, 0.0, 0.0, 0.0))
    parts = [([t for k, t in enumerate(x) if k % 3], x[::3]) for x in texts]
    ordinary, toxic = (compressor(c, WINDOW_BYTES, SEARCH_LOG) for c in _contents(parts[1][0], parts[0][0]))
    features = np.array([_gains(_plain(t), ordinary, toxic) for _, held in parts for t in held])
    marks = np.repeat([0.0, 1.0], [len(held) for _, held in parts])
    weights = _logistic(features, marks)
    weights[0] -= sample.shift
    return ToxicityModel(*_contents(texts[1], texts[0]), tuple(weights.tolist()))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text, higher for likelier toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ordinary, toxic = (compressor(c, WINDOW_BYTES, SEARCH_LOG) for c in (model.ordinary, model.toxic))
        bias, *weights = model.weights
        for batch in batches:
            gains = np.array([_gains(_plain(t.as_py()), ordinary, toxic) for t in batch]).reshape(-1, 4)
            yield pa.array(1 / (1 + np.exp(-np.clip(bias + gains @ np.array(weights), -30, 30))), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
