"""Quality score of whole texts: a linear support vector machine over naive Bayes n-gram features.

A text's features say which n-grams it holds, not how often: runs of one to
three bytes, and words that repeat at once two, three or four times.  Each is
scaled by the logarithm of how much likelier it is in good texts than in poor
ones (naive Bayes), and a hinge-loss model on the scaled features is fitted by
dual coordinate descent, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import held_out, sample_ids

PAIRS, TRIPLES = 256, 256 + (1 << 16)      # where the numbers of longer runs begin
REPEATS = TRIPLES + (1 << 18)
FEATURES = REPEATS + 3
PER_LABEL = 6000                           # labelled documents of either class that are learned from, at most
SMOOTHING, PENALTY, ROUNDS = 1.0, 0.1, 20
PIECE = 1 << 20                            # bytes of one text that are looked at together


@dataclass
class Model:
    """A weight per feature (0 for features never seen) and the constant term."""

    weights: np.ndarray
    constant: float


def features(text: bytes, seen: np.ndarray) -> np.ndarray:
    """Sorted feature numbers of a text; ``seen`` is an all-false array of ``FEATURES`` that is left as it was."""
    for at in range(0, len(text), PIECE):
        x = np.frombuffer(text, np.uint8, min(PIECE + 2, len(text) - at), at).astype(np.uint32)
        seen[x] = True
        pairs = (x[:-1] << 8) | x[1:]
        seen[PAIRS + pairs] = True
        seen[TRIPLES + ((((pairs[:-1] << 8) | x[2:]) * np.uint32(2654435761)) >> 14)] = True
    words = text.split()
    again = np.fromiter(map(bytes.__eq__, words, words[1:]), bool, max(len(words) - 1, 0))
    for k in range(3):  # again[i] after k steps: words i to i + k + 1 are one word
        seen[REPEATS + k] = again.any()
        again = again[:-1] & again[1:]
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def fit(rows: list[np.ndarray], good: np.ndarray, seed: int = 3) -> Model:
    """Naive Bayes ratios over all rows, then dual coordinate descent on the scaled indicators."""
    counts = np.stack([
        np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] or [np.array([], int)]), minlength=FEATURES)
        for side in (False, True)
    ]) + SMOOTHING
    ratio = np.log(counts[1] / (np.sum(good) + 2 * SMOOTHING)) - np.log(counts[0] / (np.sum(~good) + 2 * SMOOTHING))
    ratio[counts.sum(axis=0) == 2 * SMOOTHING] = 0
    # Either class pulls with the same total force, however rare it is.
    limit = PENALTY * len(good) / (2 * np.where(good, np.sum(good), np.sum(~good)))
    side, w, constant, alpha = np.where(good, 1.0, -1.0), np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    rng = np.random.default_rng(seed)
    for _ in range(ROUNDS):
        for i in rng.permutation(len(rows)):
            r, v = rows[i], values[i]
            gradient = side[i] * (w[r] @ v + constant) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), limit[i])  # each row has length one, and one for the constant
            if new != alpha[i]:
                step = (new - alpha[i]) * side[i]
                w[r] += step * v
                constant += step
                alpha[i] = new
    return Model(np.stack([w * ratio, ratio * ratio]), constant)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Model | None:
    """A model of ``labels`` (1 good, 0 poor) from rows that are not held out; None unless both classes occur."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(
        ~held_out("doc_id") & F.col("label").isin(0, 1)
    )
    chosen = F.broadcast(sample_ids(known, "doc_id", "label", PER_LABEL))  # bounded by PER_LABEL

    @F.arrow_udf("array<int>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(FEATURES, bool)
        for batch in batches:
            yield pa.array([features(t or b"", seen).astype(np.int32) for t in batch.cast(pa.binary()).to_pylist()],
                           pa.list_(pa.int32()))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(chosen, "doc_id").select(
        "doc_id", "label", found("text").alias("features")
    ).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    good = rows["label"].to_numpy() == 1
    if not good.any() or good.all():
        return None
    return fit([r.values.to_numpy() for r in rows["features"]], good)


def quality(text: Column, model: Model | None) -> Column:
    """Score between 0 and 1 of a text column, higher for better; 0.5 when there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(FEATURES, bool)
        weights, squares = model.weights
        for batch in batches:
            out = []
            for t in batch.cast(pa.binary()).to_pylist():
                r = features(t or b"", seen)
                out.append(weights[r].sum() / max(np.sqrt(squares[r].sum()), 1e-9) + model.constant)
            yield pa.array(1 / (1 + np.exp(-2 * np.clip(out, -50, 50))), pa.float64())

    return score(text)


def rate(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5).

    Null texts are scored like empty ones.  Repeated rows and null ids stay as
    they are, an empty table gives an empty result, other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), quality(F.col(text_col), model).alias("score")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
