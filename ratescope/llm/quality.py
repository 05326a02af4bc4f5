"""Quality filter: a small convolutional network that reads the raw bytes of whole texts.

Texts are cut into overlapping chunks. Learned filters slide over the bytes of a chunk,
the strongest answer of each filter within the chunk is kept, and a dense layer turns
these into a score. The scores of all chunks of a text, averaged and at their extremes,
give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.logistic import fit_logistic
from ratescope.llm.text import blocks, buffers

CHUNK, STEP = 512, 384
WIDTH, STRIDE = 16, 4
CODES, FILTERS = 8, 32


def chunks(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks (padded with zero bytes) of every text, and the row of each chunk."""
    sizes = np.diff(rows)
    count = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
    owner = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = rows[owner] + nth * STEP
    where = at[:, None] + np.arange(CHUNK)
    inside = where < rows[owner + 1][:, None]
    padded = np.concatenate((data, np.zeros(1, np.uint8)))
    return np.where(inside, padded[np.minimum(where, len(data))], 0).astype(np.uint8), owner


class ByteNetwork:
    """Byte codes, filters and dense layer of the network, with their training."""

    def __init__(self, seed: int = 6):
        rng = np.random.default_rng(seed)
        self.codes = rng.normal(0, 0.5, (256, CODES)).astype(np.float32)
        self.filters = rng.normal(0, (WIDTH * CODES)**-0.5, (WIDTH * CODES, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.dense = rng.normal(0, FILTERS**-0.5, FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.combine = np.array([1.0, 0.0, 0.0, 0.0])

    def _windows(self, chunk: np.ndarray) -> np.ndarray:
        coded = self.codes[chunk].reshape(len(chunk), CHUNK * CODES)
        spots = (CHUNK - WIDTH) // STRIDE + 1
        view = np.lib.stride_tricks.as_strided(
            coded, (len(chunk), spots, WIDTH * CODES),
            (coded.strides[0], STRIDE * CODES * coded.itemsize, coded.itemsize), writeable=False)
        return view.reshape(-1, WIDTH * CODES)

    def forward(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        windows = self._windows(chunk)
        answers = (windows @ self.filters).reshape(len(chunk), -1, FILTERS)
        spot = answers.argmax(1)
        pooled = np.maximum(np.take_along_axis(answers, spot[:, None], 1)[:, 0] + self.bias, 0)
        return pooled @ self.dense + self.offset[0], pooled, spot, windows

    def scores(self, chunk: np.ndarray) -> np.ndarray:
        """Score of each chunk, without what only training needs."""
        out = np.empty(len(chunk), np.float32)
        for i in range(0, len(chunk), 256):
            part = chunk[i:i + 256]
            answers = (self._windows(part) @ self.filters).reshape(len(part), -1, FILTERS)
            out[i:i + 256] = np.maximum(answers.max(1) + self.bias, 0) @ self.dense + self.offset[0]
        return out

    def fit(self, chunk: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int, seed: int = 6) -> None:
        """Adam on the logistic loss of single chunks."""
        rng = np.random.default_rng(seed)
        params = [self.codes, self.filters, self.bias, self.dense, self.offset]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        t, total = 0, epochs * -(-len(chunk) // 128)
        for _ in range(epochs):
            order = rng.permutation(len(chunk))
            for i in range(0, len(order), 128):
                rows = order[i:i + 128]
                score, pooled, spot, windows = self.forward(chunk[rows])
                slope = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[rows]) * weight[rows] / len(rows)).astype(np.float32)
                back = slope[:, None] * self.dense * (pooled > 0)
                n, spots = len(rows), len(windows) // len(rows)
                best = windows.reshape(n, spots, -1)[np.arange(n)[:, None], spot]
                to_filters = np.einsum("nfw,nf->wf", best, back)
                to_codes = (back[:, :, None] * self.filters.T).reshape(n, FILTERS, WIDTH, CODES)
                read = chunk[rows][np.arange(n)[:, None, None], spot[:, :, None] * STRIDE + np.arange(WIDTH)]
                codes = np.stack([np.bincount(read.ravel(), to_codes[..., c].ravel(), 256) for c in range(CODES)], 1)
                t += 1
                rate = 3e-3 * (1 - t / (total + 1))
                for p, g, a, b in zip(params, (codes, to_filters, back.sum(0), pooled.T @ slope, slope.sum(keepdims=True)),
                                      first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    p -= (rate * (a / (1 - 0.9**t)) / (np.sqrt(b / (1 - 0.99**t)) + 1e-8)).astype(np.float32)

    def summary(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Mean, lowest and highest chunk score of each text."""
        chunk, owner = chunks(data, rows)
        score = self.scores(chunk).astype(float)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
        if not len(first):
            return np.zeros((0, 3))
        return np.column_stack((np.add.reduceat(score, first) / np.diff(np.r_[first, len(owner)]),
                                np.minimum.reduceat(score, first), np.maximum.reduceat(score, first)))

    def probability(self, column: pa.Array) -> np.ndarray:
        x = self.summary(*buffers(column))
        return 1 / (1 + np.exp(-np.clip(x @ self.combine[:-1] + self.combine[-1], -30, 30)))


def train(texts: pa.Array, good: np.ndarray, epochs: int = 4) -> ByteNetwork:
    """Train on labelled texts: chunks inherit the label, then the chunk scores are combined by text."""
    model = ByteNetwork()
    if not len(good) or good.all() or not good.any():
        model.combine = np.array([0.0, 0.0, 0.0, 3.0 if good.all() else -3.0])
        return model
    data, rows = buffers(texts)
    chunk, owner = chunks(data, rows)
    share = good.mean()
    # Either label weighs half, and a long text no more than a short one.
    weight = np.where(good, 0.5 / share, 0.5 / (1 - share))[owner] / np.sqrt(np.bincount(owner))[owner]
    model.fit(chunk, good[owner].astype(np.float32), weight / weight.mean(), epochs)
    model.combine = fit_logistic(model.summary(data, rows), good, 1.0)
    return model


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", documents: int = 4000) -> ByteNetwork:
    """Train on at most ``documents`` labelled rows, chosen by text hash; null labels are left out.

    With one label only, every text scores on its side; with none, every text counts as good.
    """
    rows = (labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64(text), text).limit(documents).toPandas())
    return train(pa.array(rows[text].tolist(), pa.string()), rows["label"].to_numpy(int) == 1)


def score_quality(df: DataFrame, model: ByteNetwork, text: str = "text", score: str = "quality_score",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the probability that a text is of good quality, read from all of its bytes.

    Null and empty texts count as one chunk of padding.
    """
    keep = [c for c in df.columns if c != score] if keep is None else keep

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, 1 << 18):
            found = pa.array(model.probability(batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], [*keep, score])

    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(score, T.DoubleType())])
    return df.select(text, *(c for c in keep if c != text)).mapInArrow(add, schema)
