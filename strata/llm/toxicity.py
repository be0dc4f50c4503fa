"""Score texts for toxicity, learned from confirmed toxic examples and unlabelled text.

Most toxic texts carry no label, so unlabelled text cannot simply count as clean. The
classifier minimises a risk that corrects for this by the share of toxic texts (the class
prior): the loss of the confirmed examples as toxic, plus the loss of all text as clean less
the part that is due to the toxic texts in it. That difference cannot truly be negative, so
a step that would push it below zero is turned back, which keeps the model from memorising
the examples.

Features are the words that are mostly found in toxic texts, judging by their shares of the
examples and of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, pieces, text_bytes, texts_of
from strata.llm.languages import fold
from strata.llm.words import LETTER_OR_DIGIT, hashes_between, word_edges

#: Bounds of the training sample: toxic examples, labelled rows for the calibration, unlabelled texts.
EXAMPLES, LABELLED, UNLABELLED = 4000, 8000, 12000
#: Words used as features, and the toxic examples that a word must occur in.
FEATURES, LEAST_EXAMPLES = 400, 4
#: From this score on a text is called toxic.
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """Word hashes in ascending order, their weights, and the calibration of the sum."""

    words: np.ndarray
    weights: np.ndarray
    scale: float
    shift: float

    def scores(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * sums + self.shift, -30, 30)))


def _word_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word."""
    data, offsets = text_bytes(batch.column("text"))
    first, last, rows = word_edges(data, offsets, LETTER_OR_DIGIT)
    return np.repeat(np.arange(batch.num_rows), np.diff(rows)), hashes_between(data, first, last)


def _distinct_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct word of each text."""
    row, hashes = _word_rows(batch)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _chosen(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, spread evenly over all of them and the same in every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _word_sets(documents: DataFrame, chosen: DataFrame) -> list[tuple[int | None, np.ndarray]]:
    """Label and distinct word hashes of the chosen documents (a bounded number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, hashes = _distinct_words(batch)
            lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "words"])

    found = map_batches(texts_of(documents.join(F.broadcast(chosen), "doc_id"), "toxic"), run, "toxic int, words array<long>").toArrow()
    words = found["words"].combine_chunks()
    flat, offsets = np.asarray(words.values).view(np.uint64), np.asarray(words.offsets)
    return [(label, flat[a:b]) for label, a, b in zip(found["toxic"].to_pylist(), offsets, offsets[1:])]


def document_counts(documents: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each of the (ascending) words occurs, and how many documents there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, dtype=np.int64)  # the last one counts documents
        for batch in pieces(batches):
            hashes = _distinct_words(batch)[1]
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            counts += np.bincount(np.append(at[words[at] == hashes], [len(words)] * batch.num_rows).astype(np.int64), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "count"])

    found = map_batches(texts_of(documents), run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(words) + 1, dtype=np.int64)
    counts[found["word"].to_numpy()] = found["count"].to_numpy()
    return counts[:-1], int(counts[-1])


def fit_weights(toxic: np.ndarray, texts: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the constant) that minimise the non-negative positive-unlabelled risk."""
    toxic, texts = (np.hstack([x, np.ones((len(x), 1), dtype=np.float32)]) for x in (toxic, texts))
    w = np.zeros(toxic.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-toxic @ w)), 1 / (1 + np.exp(-texts @ w))
        as_toxic = -prior * (toxic.T @ (1 - p)) / len(toxic)
        as_clean = texts.T @ u / len(texts) - prior * (toxic.T @ p) / len(toxic)
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        gradient = (as_toxic + as_clean if clean_risk >= 0 else -as_clean) + decay * np.append(w[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return w


def calibrate(sums: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift that turn sums into probabilities of the label (logistic regression by Newton steps)."""
    x = np.stack([sums, np.ones_like(sums)], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (y - p) - (w - [1, 0])), -0.5, 0.5)
    return float(max(w[0], 1e-3)), float(w[1])


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to a bounded sample: see ``EXAMPLES``, ``LABELLED`` and ``UNLABELLED``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL). The class prior is the share of
    toxic rows among the labelled ones. Without a toxic example every score is 0."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    total, positive = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    nothing = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), 1.0, -30.0)
    if not positive:
        return nothing
    prior = min(max(positive / total, 1e-3), 0.9)
    samples = _chosen(known.where("toxic = 1"), EXAMPLES).unionByName(_chosen(known.where("toxic = 0"), LABELLED))
    labelled = _word_sets(documents, samples)
    others = documents.select("doc_id").join(known, "doc_id", "left_anti").select("doc_id", F.lit(None).cast("int").alias("toxic"))
    unlabelled = [w for _, w in _word_sets(documents, _chosen(others, UNLABELLED))]
    toxic, clean = ([w for t, w in labelled if t == label] for label in (1, 0))
    if not toxic:
        return nothing
    keep = clean[: int(len(toxic) * (1 - prior) / prior) + 1]
    texts = unlabelled + toxic[: int(len(keep) * prior / (1 - prior)) + 1] + keep
    words, there = np.unique(np.concatenate(toxic), return_counts=True)
    words, there = words[there >= min(LEAST_EXAMPLES, len(toxic))], there[there >= min(LEAST_EXAMPLES, len(toxic))]
    if not len(words):
        return nothing
    counts, size = document_counts(documents, words)
    rate = counts / max(size, 1)
    telling = prior * there / len(toxic) >= rate / 2  # half of its texts or more are toxic by this count
    best = np.argsort(-there[telling], kind="stable")[:FEATURES]
    words = np.sort(words[telling][best])

    def matrix(sets: list[np.ndarray]) -> np.ndarray:
        return np.array([np.isin(words, s, assume_unique=True) for s in sets], dtype=np.float32).reshape(len(sets), len(words))

    weights = fit_weights(matrix(toxic), matrix(texts), prior)
    x, y = matrix(toxic + keep), np.repeat([1.0, 0.0], [len(toxic), len(keep)])
    scale, shift = calibrate(x @ weights[:-1], y)
    return ToxicityModel(words, weights[:-1], scale, shift)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    NULL text is read as empty and gets the score of a text without any known word; equal
    texts get equal scores; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, hashes = _word_rows(batch)
            known, at = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            if len(model.words):
                at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                known = np.flatnonzero(model.words[at] == hashes)
            pairs = np.unique(row[known] * len(model.words) + at[known])
            size = max(len(model.words), 1)
            sums = np.bincount(pairs // size, model.weights[pairs % size], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(sums))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = map_batches(texts_of(documents, "doc_id"), run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def predict_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned from the rows outside fold 1 of 3.

    Returns ``doc_id``, ``held_out`` (whether the row is in that fold), ``score`` and
    ``predicted``; see :func:`score_toxicity`."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train(documents.where(~held_out), labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
