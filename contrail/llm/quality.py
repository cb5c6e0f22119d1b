"""A text quality classifier that reads bytes: a small convolutional network.

Learned filters slide over every byte of a document. In each of the
overlapping chunks that cover it, a filter keeps its strongest response, and
the mean and the strongest of the chunks' values are combined into one
probability. No text is cut short: a longer document has more chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import in_pieces, sample_by_hash

#: Half a chunk in bytes: chunks are two blocks long and begin at every block.
BLOCK = 256
#: Blocks worked on at a time, however long a text is.
STEP = 4096


@dataclass
class Network:
    """``filters`` by offset, byte and filter; ``combine`` weighs the mean of the chunks, then the strongest."""

    filters: np.ndarray
    bias: np.ndarray
    combine: np.ndarray
    offset: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.combine, self.offset]


def laid_out(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one byte array, each padded to whole blocks, and the number of blocks of each."""
    blocks = np.array([(len(x) + width - 1) // BLOCK + 1 for x in texts])
    padded = b"".join(x.ljust(n * BLOCK, b"\0") for x, n in zip(texts, blocks.tolist(), strict=True))
    return np.frombuffer(padded + bytes(width - 1), dtype=np.uint8), blocks


def strongest(net: Network, data: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in each block, and at which of its bytes.

    Texts lie side by side, so the last windows of one would reach into the
    next; they are left out. The padding before them has seen all of the text.
    """
    width, blocks = len(net.filters), int(counts.sum())
    ends = np.cumsum(counts) * BLOCK
    values, places = np.empty((blocks, len(net.bias)), np.float32), np.empty((blocks, len(net.bias)), np.int64)
    for start in range(0, blocks, STEP):
        size = min(STEP, blocks - start) * BLOCK
        part = data[start * BLOCK : start * BLOCK + size + width - 1]
        total = net.filters[0].take(part[:size], axis=0)
        for offset in range(1, width):
            total += net.filters[offset].take(part[offset : offset + size], axis=0)
        here = ends[(ends > start * BLOCK) & (ends <= start * BLOCK + size)] - start * BLOCK
        total[(here[:, None] - np.arange(1, width)).ravel()] = -np.inf
        total = total.reshape(-1, BLOCK, len(net.bias))
        where = total.argmax(1)
        places[start : start + len(where)] = where
        values[start : start + len(where)] = np.take_along_axis(total, where[:, None], 1)[:, 0]
    return values, places


def pooled(blocks: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each chunk from those of its two blocks, and the document of each chunk."""
    after = np.minimum(np.arange(len(blocks)) + 1, np.repeat(starts + counts - 1, counts))
    return np.maximum(blocks, blocks[after]), after


def probabilities(net: Network, texts: Sequence[bytes]) -> np.ndarray:
    """The probability of good quality for each text; an empty text has the one of a blank chunk."""
    if not len(texts):
        return np.zeros(0)
    data, counts = laid_out(texts, len(net.filters))
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    chunks = np.tanh(pooled(strongest(net, data, counts)[0], starts, counts)[0] + net.bias)
    features = np.hstack([np.add.reduceat(chunks, starts) / counts[:, None], np.maximum.reduceat(chunks, starts)])
    return 1 / (1 + np.exp(-(features @ net.combine + net.offset[0]).astype(np.float64)))


def train(texts: Sequence[bytes], labels: Sequence[int], filters: int = 16, width: int = 5, passes: int = 8, seed: int = 1) -> Network:
    """Fit a network by gradient descent (Adam) on whole texts in small batches."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32), np.full(filters, -2.0, np.float32),
        rng.normal(0, 0.3, 2 * filters).astype(np.float32), np.zeros(1, np.float32),
    )
    y = np.asarray(labels, dtype=np.float32)
    means, squares = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()]
    step, size = 0, 32
    for turn in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), size):
            picked = order[at : at + size]
            step += 1
            rate = 0.02 * (1 - turn / passes)
            for i, (part, slope) in enumerate(zip(net.parts(), _slopes(net, [texts[i] for i in picked], y[picked]), strict=True)):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                part -= rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-6)
    return net


def _slopes(net: Network, texts: Sequence[bytes], y: np.ndarray) -> list[np.ndarray]:
    width, n_filters = len(net.filters), len(net.bias)
    data, counts = laid_out(texts, width)
    highest, where = strongest(net, data, counts)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    owner = np.repeat(np.arange(len(texts)), counts)
    joined, after = pooled(highest, starts, counts)
    chunks = np.tanh(joined + net.bias)
    mean, top = np.add.reduceat(chunks, starts) / counts[:, None], np.maximum.reduceat(chunks, starts)
    features = np.hstack([mean, top])
    p = 1 / (1 + np.exp(-(features @ net.combine + net.offset[0])))
    error = (p - y) / len(texts)
    to_mean, to_top = net.combine[:n_filters], net.combine[n_filters:]
    is_top = chunks == top[owner]
    is_top = is_top / np.maximum(np.add.reduceat(is_top.astype(np.float32), starts), 1)[owner]
    slope = error[owner][:, None] * (to_mean / counts[owner][:, None] + to_top * is_top) * (1 - chunks**2)
    block = np.where(highest >= highest[after], np.arange(len(chunks))[:, None], after[:, None])
    byte = block * BLOCK + np.take_along_axis(where, block, 0)
    column = np.broadcast_to(np.arange(n_filters), byte.shape)
    for_filters = np.zeros_like(net.filters)
    for offset in range(width):
        cell = data[byte + offset].astype(np.int64) * n_filters + column
        for_filters[offset] = np.bincount(cell.ravel(), slope.ravel(), 256 * n_filters).reshape(256, n_filters)
    return [for_filters, slope.sum(0), features.T @ error + 1e-4 * net.combine, np.array([error.sum()])]


def fit_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    most_documents: int = 4000,
) -> Network:
    """A network trained on a bounded sample of labelled documents, with their whole texts.

    ``most_documents`` bounds the sample; scoring has no such limit. Null
    labels are left out, and repeated texts count once, as poor if any of them
    is. Without any labelled document, scores mean nothing and are near one half.
    """
    wanted = sample_by_hash(labels.where(F.col(label).isNotNull()).select(key, label), key, most_documents)
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("raw")
    sample = docs.join(F.broadcast(wanted), key).groupBy(raw).agg(F.min(label).alias(label))
    rows = sample.orderBy(F.xxhash64("raw")).toArrow()
    return train([bytes(x) for x in rows["raw"].to_pylist()], rows[label].to_pylist())


def score_quality(docs: DataFrame, net: Network, text: str = "text", score: str = "score") -> DataFrame:
    """Every row of ``docs`` with the texts' column replaced by a probability of good quality.

    A null text counts as empty. A column that already has the score's name is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, score)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text, 1 << 20):
            texts = [(x or "").encode() for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(probabilities(net, texts))], names=[*kept, score])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, text).mapInArrow(run, f"{fields}`{score}` double")
