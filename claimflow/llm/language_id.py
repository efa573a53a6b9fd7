"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams of one to three
characters.  The weights are trained one document at a time with
follow-the-regularised-leader and elastic-net penalties, which keeps most of
them at zero, and a temperature fitted on documents aside of the training
ones turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.samples import is_held_out, sample_per_label
from claimflow.llm.texts import map_texts

N_FEATURES = 1 << 13


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed character n-grams, letter case and digits levelled."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where((codes >= 48) & (codes < 58), np.uint32(48), codes)
    total = np.zeros(N_FEATURES, np.int64)
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(1, 4):
        if len(codes) < n:
            break
        hashed = (hashed[:len(codes) - n + 1] * np.uint32(0x01000193) ^ codes[n - 1:]) * np.uint32(0x9E3779B1)
        total += np.bincount(hashed >> np.uint32(32 - 13), minlength=N_FEATURES)
    return total


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, and the number of texts, counted over all of ``docs``."""
    def partial(batches):
        found, n = np.zeros(N_FEATURES, np.int64), 0
        for rows in batches:
            for text in rows.column(0).to_pylist():
                found += ngram_counts(text) > 0
                n += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int64()), pa.array([n, *found[at]], pa.int64())],
                                         names=["feature", "n"])

    counts = (docs.where("text is not null").select("text").mapInArrow(partial, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    frequencies = np.zeros(N_FEATURES, np.int64)
    for row in counts:
        if row.feature >= 0:
            frequencies[row.feature] = row.n
    return frequencies, next((r.n for r in counts if r.feature < 0), 0)


@dataclass
class LanguageModel:
    """Languages, IDF weights per feature, and the weights of every feature and language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> np.ndarray:
        """Unit-length TF-IDF vector of a text, with damped term counts."""
        return tf_idf(ngram_counts(text), self.idf)

    def predict(self, text: str) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` with 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        p = softmax(self.vector(text) @ self.weights / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def sparse_counts(text: str) -> tuple[bytes, bytes]:
    """The n-gram features that a text has, and how often, as 32-bit integers."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    return at.astype(np.int32).tobytes(), np.minimum(counts[at], (1 << 31) - 1).astype(np.int32).tobytes()


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], n_classes: int, alpha: float = 2.0, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.01, epochs: int = 3, seed: int = 0) -> np.ndarray:
    """Weights by follow-the-regularised-leader with per-coordinate steps and elastic net.

    A vector is given by its features and their values.
    """
    z = np.zeros((N_FEATURES, n_classes))
    n = np.zeros((N_FEATURES, n_classes))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(vectors)):
            at, x = vectors[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature under which the labels are likeliest, searched on a fine grid."""
    def loss(t: float) -> float:
        p = softmax(scores / t)[np.arange(len(labels)), labels]
        return float(-np.log(np.maximum(p, 1e-12)).mean())

    return min(np.geomspace(0.05, 10, 120).tolist(), key=loss) if len(labels) else 1.0


def fit_languages(docs: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn the languages of all documents that are not held out.

    IDF weights count every one of those documents.  The regression sees
    about ``per_language`` of each language, a bound that holds at any corpus
    size; a fifth of them fits the temperature.
    """
    learned = docs.where("lang is not null and text is not null").where(~is_held_out())
    frequencies, n_docs = document_frequencies(learned)
    idf = np.log((1 + n_docs) / (1 + frequencies)) + 0.05
    sample = (map_texts(sample_per_label(learned.select("doc_id", "lang", "text"), "lang", per_language),
                        sparse_counts, {"features": "binary", "counts": "binary"},
                        keep=("doc_id", "lang")).orderBy("doc_id", "lang", "features", "counts").collect())
    languages = sorted({r.lang for r in sample})
    features = [np.frombuffer(r.features, np.int32) for r in sample]
    vectors = [(at, tf_idf(np.frombuffer(r.counts, np.int32), idf[at])) for at, r in zip(features, sample)]
    labels = [languages.index(r.lang) for r in sample]
    aside = np.arange(len(sample)) % 5 == 4
    if not sample:
        return LanguageModel([], idf, np.zeros((N_FEATURES, 0)))
    weights = train_ftrl([v for v, a in zip(vectors, aside) if not a], [y for y, a in zip(labels, aside) if not a],
                         len(languages))
    scores = np.array([v @ weights[at] for (at, v), a in zip(vectors, aside) if a]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float32), fit_temperature(scores, np.array(labels)[aside]))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every whole text, with its calibrated probability.

    Only the text is an input of a prediction.  Null texts and texts without
    a letter are ``und`` with score 0, and so is every text if no document
    has a language to learn.  Repeated rows each get their row; other columns
    are ignored.
    """
    model = fit_languages(docs)
    return (map_texts(docs, model.predict, {"lang_pred": "string", "score": "double"})
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
