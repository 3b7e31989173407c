"""Score the quality of texts with attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its byte pairs;
a gated attention network weighs the passages, and the weighted mean of their
encodings gives the document's score. Only documents are labelled: training
finds out which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import slices, text_bytes
from .samples import labelled_texts

PASSAGE_BYTES = 512
BINS = 1024
HIDDEN = 32
GATE = 16
SAMPLE_PER_LABEL = 1_000
SAMPLE_CHARS = 6_000
EPOCHS = 20
SLICE_BYTES = 4 << 20

Weights = dict[str, np.ndarray]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte-pair profiles of all passages of all texts, and how many passages each text has (one at least)."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    passage = first[text] + (np.arange(len(data)) - offsets[text]) // PASSAGE_BYTES
    pair = data.astype(np.int64)
    pair[:-1] += pair[1:] * 257
    total = int(counts.sum())
    profile = np.bincount(passage * BINS + pair * 40503 % 65521 % BINS, minlength=total * BINS).reshape(total, BINS)
    profile = np.sqrt(profile, dtype=np.float32)
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _encode(w: Weights, profile: np.ndarray) -> tuple[np.ndarray, ...]:
    code = np.tanh(profile @ w["encode"] + w["encode_bias"])
    signal, gate = np.tanh(code @ w["signal"]), _sigmoid(code @ w["gate"])
    return code, signal, gate, (signal * gate) @ w["attend"]


def _forward(w: Weights, profile: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    starts = np.cumsum(counts) - counts
    code, signal, gate, energy = _encode(w, profile)
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
    attention = energy / np.repeat(np.add.reduceat(energy, starts), counts)
    pooled = np.add.reduceat(attention[:, None] * code, starts)
    return {
        "code": code, "signal": signal, "gate": gate, "attention": attention, "pooled": pooled,
        "score": _sigmoid(pooled @ w["out"] + w["out_bias"]),
    }


def long_text_score(w: Weights, text: pa.Array, piece: int = SLICE_BYTES) -> np.ndarray:
    """The score of one text, as ``_forward`` gives it, with the passages of one piece in memory at a time.

    ``piece`` is a multiple of ``PASSAGE_BYTES``. The weighted sum of the encodings so far is
    rescaled whenever a passage with a higher energy turns up.
    """
    data, _ = text_bytes(text)
    top, weight, pooled = -np.inf, 0.0, np.zeros(HIDDEN)
    for at in range(0, max(len(data), 1), piece):
        # One byte more completes the last pair; the passage it opens is left out.
        part = pa.array([data[at : at + piece + 1].tobytes()], pa.binary())
        code, _, _, energy = _encode(w, passages(part)[0][: piece // PASSAGE_BYTES])
        higher = max(top, float(energy.max()))
        share = np.exp(energy.astype(np.float64) - higher)
        scale = np.exp(top - higher)
        weight, pooled, top = weight * scale + share.sum(), pooled * scale + share @ code, higher
    return _sigmoid(pooled / weight @ w["out"] + w["out_bias"])


def _gradients(w: Weights, profile: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Weights:
    f = _forward(w, profile, counts)
    error = (f["score"] - labels) / len(labels)
    to_pooled = np.repeat(error[:, None] * w["out"], counts, axis=0)
    pull = (to_pooled * f["code"]).sum(1)
    mean_pull = np.add.reduceat(f["attention"] * pull, np.cumsum(counts) - counts)
    to_energy = f["attention"] * (pull - np.repeat(mean_pull, counts))
    to_gated = to_energy[:, None] * w["attend"]
    to_signal = to_gated * f["gate"] * (1 - f["signal"] ** 2)
    to_gate = to_gated * f["signal"] * f["gate"] * (1 - f["gate"])
    to_code = f["attention"][:, None] * to_pooled + to_signal @ w["signal"].T + to_gate @ w["gate"].T
    to_code *= 1 - f["code"] ** 2
    return {
        "encode": profile.T @ to_code, "encode_bias": to_code.sum(0),
        "signal": f["code"].T @ to_signal, "gate": f["code"].T @ to_gate,
        "attend": (f["signal"] * f["gate"]).T @ to_energy,
        "out": f["pooled"].T @ error, "out_bias": error.sum(keepdims=True),
    }


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.01) -> Weights:
    """Fit the network to labelled texts with Adam; the same input gives the same weights."""
    rng = np.random.default_rng(7)
    shapes = {"encode": (BINS, HIDDEN), "signal": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "out": (HIDDEN,)}
    w = {k: (rng.normal(size=s) / np.sqrt(s[0] if k != "encode" else 8)).astype(np.float32) for k, s in shapes.items()}
    w |= {"encode_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)}
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    profile, counts = passages(pa.array(texts, pa.string()))
    starts, step = np.cumsum(counts) - counts, 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(texts)), max(len(texts) // batch, 1)):
            rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in part])
            step += 1
            for k, g in _gradients(w, profile[rows], counts[part], labels[part]).items():
                g = g + 1e-4 * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g * g
                w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame) -> Weights:
    """Learn from ``labels.quality`` (1 or 0) on at most ``SAMPLE_PER_LABEL`` texts per label.

    Without labelled texts of both kinds every text scores 0.5.
    """
    sample = labelled_texts(docs, labels, "quality", SAMPLE_PER_LABEL, SAMPLE_CHARS)
    marks = np.repeat(np.float32([0, 1]), [len(sample.zeros), len(sample.ones)])
    if not sample.zeros or not sample.ones:
        return {k: np.zeros_like(v) for k, v in train(["a", "b"], np.float32([0, 1]), epochs=1).items()}
    weights = train(sample.zeros + sample.ones, marks)
    weights["out_bias"] = weights["out_bias"] - np.float32(sample.shift)
    return weights


def quality_of(text: Column, weights: Weights) -> Column:
    """Score from 0 to 1 of each whole text, all passages weighed; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # a text longer than a slice is alone in its own
            scores = [
                long_text_score(weights, texts) if len(texts) == 1 else _forward(weights, *passages(texts))["score"]
                for texts in slices(batch, SLICE_BYTES)
            ]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = fit_quality(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
