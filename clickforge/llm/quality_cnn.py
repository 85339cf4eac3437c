"""Text quality from raw bytes, by a small convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it.  In each chunk learned
filters slide over the bytes and keep their largest response; a hidden layer
combines them, its largest values over all chunks describe the text, and a
logistic unit makes one probability of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.labelled import labelled_sample
from clickforge.llm.wordhash import blocks

EXAMPLES = 1500  # labelled documents of each kind to learn from at most
CHUNK, STEP = 256, 192  # bytes of a chunk, and from one chunk to the next
WIDTH, STRIDE = 8, 2  # bytes under a filter, and from one place of it to the next
CHANNELS, FILTERS, HIDDEN = 6, 24, 16
EPOCHS, BATCH, RATE = 5, 24, 0.01
CHUNKS_AT_ONCE = 512


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chunks x CHUNK) bytes, zero-filled at the end of a text, and the first chunk of each text (each has one)."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[owner] + (np.arange(first[-1]) - first[owner]) * STEP
    place = start[:, None] + np.arange(CHUNK)
    inside = place < offsets[owner + 1][:, None]
    out = np.zeros(place.shape, np.uint8)
    out[inside] = data[place[inside]]
    return out, first


class ByteNetwork:
    """The network's weights, with its forward and backward passes."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "bytes": draw(256, CHANNELS, scale=0.5), "filters": draw(WIDTH * CHANNELS, FILTERS, scale=0.2),
            "filter_bias": np.zeros(FILTERS, np.float32), "hidden": draw(FILTERS, HIDDEN, scale=0.3),
            "hidden_bias": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN, scale=0.3), "out_bias": np.zeros(1, np.float32)}
        self.shift = 0.0

    def _windows(self, block: np.ndarray) -> np.ndarray:
        channels = self.weights["bytes"][block]
        view = np.lib.stride_tricks.sliding_window_view(channels.reshape(len(block), -1), WIDTH * CHANNELS, axis=1)
        return view[:, ::STRIDE * CHANNELS]

    def _hidden(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values of each chunk, the filters' largest responses, and where they were."""
        w = self.weights
        response = self._windows(block) @ w["filters"]
        where = response.argmax(axis=1)
        largest = np.take_along_axis(response, where[:, None], 1)[:, 0] + w["filter_bias"]
        return np.maximum(largest, 0) @ w["hidden"] + w["hidden_bias"], largest, where

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        block, first = chunks(data, offsets)
        w = self.weights
        hidden = np.concatenate([self._responses(block[i:i + CHUNKS_AT_ONCE])
                                 for i in range(0, len(block), CHUNKS_AT_ONCE)])
        pooled = np.maximum(np.maximum.reduceat(hidden, first[:-1]), 0)
        return 1 / (1 + np.exp(-(pooled @ w["out"] + w["out_bias"][0] + self.shift).astype(float)))

    def _responses(self, block: np.ndarray) -> np.ndarray:
        w = self.weights
        largest = (self._windows(block) @ w["filters"]).max(axis=1) + w["filter_bias"]
        return np.maximum(largest, 0) @ w["hidden"] + w["hidden_bias"]

    def gradients(self, block: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some texts."""
        w = self.weights
        hidden, largest, where = self._hidden(block)
        texts, units = np.arange(len(labels)), np.arange(HIDDEN)
        best = np.stack([a + hidden[a:b].argmax(axis=0) for a, b in zip(first, first[1:])])
        pooled = np.maximum(hidden[best, units], 0)
        error = (1 / (1 + np.exp(-(pooled @ w["out"] + w["out_bias"][0]))) - labels).astype(np.float32) / len(texts)
        to_hidden = np.zeros_like(hidden)
        np.add.at(to_hidden, (best, np.broadcast_to(units, best.shape)), error[:, None] * w["out"] * (pooled > 0))
        active = np.maximum(largest, 0)
        to_filters = to_hidden @ w["hidden"].T * (largest > 0)
        rows = np.flatnonzero(to_filters.any(axis=1))
        to_filters, where = to_filters[rows], where[rows]
        seen = self._windows(block[rows])[np.arange(len(rows))[:, None], where]
        place = where[:, :, None] * STRIDE + np.arange(WIDTH)
        to_bytes = np.zeros_like(w["bytes"])
        moved = to_filters[:, :, None, None] * w["filters"].T.reshape(FILTERS, WIDTH, CHANNELS)
        np.add.at(to_bytes, block[rows][np.arange(len(rows))[:, None, None], place], moved)
        return {"bytes": to_bytes, "filters": np.einsum("nf,nfw->wf", to_filters, seen),
                "filter_bias": to_filters.sum(axis=0), "hidden": active.T @ to_hidden,
                "hidden_bias": to_hidden.sum(axis=0), "out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, texts: pa.Array, labels: np.ndarray, counts: np.ndarray, seed: int = 7) -> None:
        """Learn from whole texts by Adam; ``counts`` of labels 0 and 1 correct for how they were sampled."""
        rng, step = np.random.default_rng(seed), 0
        moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in self.weights.items()}
        items = [chunks(data, offsets) for _, data, offsets in blocks(texts)]
        parts = [block[a:b] for block, first in items for a, b in zip(first, first[1:])]
        total = EPOCHS * -(-len(parts) // BATCH)
        for _ in range(EPOCHS):
            order = rng.permutation(len(parts))
            for chosen in np.split(order, range(BATCH, len(order), BATCH)):
                block = np.concatenate([parts[i] for i in chosen])
                first = np.concatenate([[0], np.cumsum([len(parts[i]) for i in chosen])])
                step += 1
                rate = RATE * (1 - step / (total + 1))
                for name, slope in self.gradients(block, first, labels[chosen]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        sampled = np.bincount(labels, minlength=2) + 0.5
        self.shift = float(np.log((counts[1] + 0.5) / (counts[0] + 0.5)) - np.log(sampled[1] / sampled[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ByteNetwork:
    """Learn from at most ``examples`` documents of each label; ``labels`` has doc_id and label (1 for good)."""
    sample, counts = labelled_sample(docs, labels, examples)
    network = ByteNetwork()
    if len(sample):
        network.fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), counts)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add quality (0 to 1) to ``docs``; null and empty texts are scored as one chunk of zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.predict(data, offsets)
                                                          for _, data, offsets in blocks(column))]))

    return docs.withColumn("quality", F.arrow_udf(run, "double")(F.col("text")))
