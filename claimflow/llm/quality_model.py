"""A small byte-level convolutional network that scores the quality of texts.

Learned filters slide over the UTF-8 bytes of overlapping chunks that cover
the whole text.  Each filter's strongest response per chunk is kept, averaged
over the chunks, and a logistic unit combines the averages into one
probability.  Everything is numpy; training runs on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.samples import is_held_out, sample_per_label
from claimflow.llm.texts import map_texts

RUN = 256  # chunks whose responses are held at once


def sigmoid(z: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


@dataclass
class ByteNetwork:
    """Weights: ``filters[filter, offset, byte]``, and the logistic unit over the pooled responses."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float
    chunk: int = 256

    def pooled(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean over chunks of each filter's maximum, the places of the maxima, and the padded bytes.

        Start positions are cut into runs of ``chunk``; as every window
        reaches into the next run, chunks overlap and no window is lost.
        Short texts are padded with zero bytes.
        """
        n_filters, width, _ = self.filters.shape
        codes = np.frombuffer(data + b"\0" * max(width - len(data), 0), np.uint8)
        n = len(codes) - width + 1
        top, places = [], []
        for start in range(0, n, RUN * self.chunk):  # a long text takes no more memory than a run of chunks
            part = codes[start:start + RUN * self.chunk + width - 1].astype(np.intp)
            m = len(part) - width + 1
            n_chunks = -(-m // self.chunk)
            found = np.full((n_filters, n_chunks * self.chunk), -np.inf, np.float32)
            for response, tables in zip(found[:, :m], self.filters):
                response[:] = tables[0].take(part[:m])
                for offset in range(1, width):
                    response += tables[offset].take(part[offset:offset + m])
            by_chunk = found.reshape(n_filters, n_chunks, self.chunk)
            best = by_chunk.argmax(axis=2)
            top.append(np.take_along_axis(by_chunk, best[:, :, None], axis=2)[:, :, 0])
            places.append(np.where(top[-1] > 0, best + np.arange(n_chunks) * self.chunk + start, -1))
        return np.maximum(np.concatenate(top, axis=1), 0).mean(axis=1), np.concatenate(places, axis=1), codes

    def score(self, text: str) -> float:
        """Probability that the text is of good quality; an empty text is scored as zero bytes."""
        return sigmoid(self.pooled(text.encode())[0] @ self.weights + self.bias)


def train(texts: list[bytes], labels: list[int], n_filters: int = 8, width: int = 4, epochs: int = 6,
          rate: float = 0.015, batch: int = 16, seed: int = 0) -> ByteNetwork:
    """Fit the network by stochastic gradients with Adam; both labels weigh the same in total.

    Only the window that gave a chunk's maximum passes a gradient back, so a
    step touches a few table entries per chunk.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.3, (n_filters, width, 256)).astype(np.float32),
                      rng.normal(0, 0.5, n_filters).astype(np.float32), 0.0)
    share = float(np.mean(labels)) if labels else 0.5
    if not labels or share in (0, 1):  # nothing to tell apart
        net.weights[:] = 0
        net.bias = 10 * (share - 0.5)
        return net
    balance = (0.5 / (1 - share), 0.5 / share)
    params = [net.filters, net.weights, np.zeros(1, np.float32)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            for i in order[at:at + batch]:
                pooled, places, codes = net.pooled(texts[i])
                error = (sigmoid(pooled @ net.weights + net.bias) - labels[i]) * balance[labels[i]] / batch
                grads[1] += error * pooled
                grads[2] += error
                which, chunk = np.nonzero(places >= 0)
                start = places[which, chunk]
                for offset in range(width):
                    np.add.at(grads[0], (which, offset, codes[start + offset]),
                              error * net.weights[which] / places.shape[1])
            step += 1
            for param, grad, mean, square in zip(params, grads, means, squares):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                param -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            net.bias = float(params[2][0])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1200) -> ByteNetwork:
    """Train on about ``per_label`` documents of each label, none of them held out.

    The sample's bound holds at any corpus size.  Training and scoring read whole texts.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").where(~is_held_out())
    chosen = sample_per_label(known, "quality", per_label)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", text.alias("text"))
            .orderBy("doc_id", "quality", "text").collect())
    return train([r["text"].encode() for r in rows], [int(r["quality"]) for r in rows])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality score of every whole text, and 1 as prediction from ``threshold`` up.

    Only the text is an input of the score.  Null texts are scored as empty
    ones, null labels are not learned from, repeated rows each get their row,
    and other columns are ignored.  Without any labels every score is 0.5.
    """
    network = fit_quality(docs, labels)

    def measure(text: str) -> tuple[float, int]:
        score = network.score(text)
        return score, int(score >= threshold)

    return (map_texts(docs, measure, {"score": "double", "predicted": "int"})
            .select("doc_id", is_held_out().alias("held_out"), "score", "predicted"))
