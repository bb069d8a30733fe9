"""Text quality by the votes of the most similar labelled texts.

A text becomes a vector in a latent-semantic space: hashed counts of its byte trigrams, and of words
that repeat the word before, weighted by rarity and projected on the strongest directions of a
labelled sample. Its score is the share of
good labels among its nearest labelled texts, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIGRAMS = 4096
FEATURES = TRIGRAMS + 1
#: Repeated words are one feature against thousands; this is its weight.
REPEAT_WEIGHT = 10.0
DIRECTIONS = 64
#: Labelled texts that vote; also the bound on what is broadcast and on what the driver gathers.
MAX_LABELLED = 4000
NEIGHBOURS = 15
#: Texts scored at a time, and bytes of one text counted at a time.
BLOCK_TEXTS = 256
BLOCK_BYTES = 1 << 20


FEATURE_WEIGHTS = np.append(np.ones(TRIGRAMS, np.float32), np.float32(REPEAT_WEIGHT))


@dataclass(frozen=True)
class QualityModel:
    rarity: np.ndarray  # FEATURES
    directions: np.ndarray  # FEATURES x DIRECTIONS
    vectors: np.ndarray  # labelled texts x DIRECTIONS, of length 1
    labels: np.ndarray  # 0.0 or 1.0 for each of them
    prior: float  # for texts that resemble no labelled one


def repeated_words(text: bytes) -> int:
    """How many words equal the word before."""
    repeats, at, last = 0, 0, []
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        words = last + text[at:end].split()
        repeats += sum(map(eq, words, words[1:]))
        at, last = end, words[-1:]
    return repeats


def text_weights(text: str | None) -> np.ndarray:
    """Damped counts of hashed byte trigrams and of repeated words over the whole text."""
    text = (text or "").encode()
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(TRIGRAMS, np.int64)
    for at in range(0, max(len(data) - 2, 0), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES + 2]
        trigrams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(trigrams * np.uint32(2654435761) >> np.uint32(20), minlength=TRIGRAMS)
    return np.log1p(np.append(counts, repeated_words(text))).astype(np.float32) * FEATURE_WEIGHTS


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` texts labelled 0 or 1, chosen by a hash of the text.

    Rows with another label or none are left out. Without any labelled text every score is 0.5.
    """

    @F.arrow_udf("binary")
    def weights(texts: pa.Array) -> pa.Array:
        return pa.array([text_weights(x.as_py()).astype(np.float16).tobytes() for x in texts], pa.binary())

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("label in (0, 1)")
    sample = rows.orderBy(F.xxhash64("text"), "label").limit(max_labelled)
    found = sample.select(weights("text").alias("weights"), "label").toArrow()
    labels = found["label"].to_numpy().astype(np.float32)
    if not len(labels):
        return QualityModel(np.ones(FEATURES, "f4"), np.zeros((FEATURES, 1), "f4"), np.zeros((0, 1), "f4"), labels, 0.5)
    rows = np.stack([np.frombuffer(x.as_py(), np.float16) for x in found["weights"]]).astype(np.float32)
    rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32) + 1
    rows = _unit(rows * rarity)
    basis = np.random.default_rng(0).standard_normal((FEATURES, DIRECTIONS + 8)).astype(np.float32)
    for _ in range(5):  # subspace iteration towards the right singular vectors
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    turn = np.linalg.svd(rows @ basis, full_matrices=False)[2]
    directions = np.ascontiguousarray((basis @ turn.T)[:, :DIRECTIONS])
    return QualityModel(rarity, directions, _unit(rows @ directions), labels, float(labels.mean()))


def vote(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """Scores of a block of texts."""
    rows = np.stack([text_weights(x) for x in texts])
    likeness = _unit((rows * model.rarity) @ model.directions) @ model.vectors.T
    k = min(NEIGHBOURS, likeness.shape[1])
    if not k:
        return np.full(len(texts), model.prior)
    nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(likeness, nearest, 1), 0).astype(np.float64)
    total = weights.sum(1)
    return np.where(total > 0, (weights * model.labels[nearest]).sum(1) / np.where(total > 0, total, 1), model.prior)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """A text column's scores from 0 to 1. Null and empty texts get the share of good labels."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = [vote(texts[at : at + BLOCK_TEXTS].to_pylist(), model) for at in range(0, len(texts), BLOCK_TEXTS)]
        return pa.array(np.clip(np.concatenate([np.zeros(0), *blocks]), 0, 1))

    return score(text)
