"""Text quality by a small byte-level convolutional network, trained and run in numpy.

The network reads bytes, not words, so it needs no vocabulary and works for any
language. A text is cut into overlapping chunks of bytes that cover all of it.
Each chunk gets the same learned filters over the embeddings of its bytes. The
strongest response of each filter anywhere in the text is kept, and these are
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.llm.texts import text_blocks

CHUNK, STRIDE = 32, 16
EMBEDDED, FILTERS = 6, 32
#: The most labelled texts that the network is fitted on.
TRAIN_TEXTS = 4000
THRESHOLD = 0.3
#: Bytes and chunks taken at a time when scoring.
SCORED_BYTES, SCORED_CHUNKS = 1_000_000, 20_000


class Network(NamedTuple):
    embedding: np.ndarray  # 256 x EMBEDDED
    filters: np.ndarray  # CHUNK * EMBEDDED x FILTERS
    bias: np.ndarray  # FILTERS
    output: np.ndarray  # FILTERS + 1: for the strongest responses and a constant


def chunked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(padded bytes, where each chunk begins in them, first chunk of each text and the total).

    Every text is padded with spaces to a whole number of strides, one chunk at least.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - CHUNK) // STRIDE), 0) + 1
    padded = (counts - 1) * STRIDE + CHUNK
    begin = np.cumsum(padded) - padded
    room = np.full(int(padded.sum()), 32, np.uint8)
    room[np.repeat(begin - offsets[:-1], sizes) + np.arange(len(data))] = data
    first = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(begin, counts) + (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * STRIDE
    return room, at, first


def seen(net: Network, room: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the chunks that begin ``at``, and their embeddings side by side."""
    chunks = np.lib.stride_tricks.sliding_window_view(room, CHUNK)[at]
    return chunks, net.embedding[chunks].reshape(len(chunks), -1)


def strongest(net: Network, room: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the strongest response of each filter (and a constant), and the chunks that give them.

    Chunks are taken a part at a time, so a long text needs no more memory than a short one.
    """
    texts = len(first) - 1
    best, where = np.full((texts, FILTERS), -np.inf, np.float32), np.zeros((texts, FILTERS), np.int64)
    for begin in range(0, len(at), SCORED_CHUNKS):
        end = min(begin + SCORED_CHUNKS, len(at))
        found = seen(net, room, at[begin:end])[1] @ net.filters
        low, high = np.searchsorted(first, begin, "right") - 1, np.searchsorted(first, end, "left")
        cuts = np.maximum(first[low:high], begin) - begin
        top = np.maximum.reduceat(found, cuts)
        better = top > best[low:high]
        best[low:high][better] = top[better]
        text = np.repeat(np.arange(high - low), np.diff(np.append(cuts, end - begin)))
        row, column = np.nonzero((found == top[text]) & better[text])
        where[low + text[row[::-1]], column[::-1]] = begin + row[::-1]  # The first of equal ones.
    return np.hstack((np.maximum(best + net.bias, 0), np.ones((texts, 1), np.float32))), where


def probability(net: Network, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ net.output, -30, 30)))


def fit(texts: pa.Array, good: np.ndarray, rounds: int = 12, seed: int = 7) -> Network:
    """Train on ``texts`` by stochastic gradient descent (Adam, with falling steps) on the log loss; ``good`` holds 0 or 1.

    With no text, or only one label, the network gives the share of good texts (one half if unknown).
    """
    rng = np.random.default_rng(seed)
    share = float(np.clip((good.sum() + 0.5) / (len(good) + 1), 0.01, 0.99))
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    output = np.append(draw(FILTERS, scale=0.1), np.log(share / (1 - share))).astype(np.float32)
    net = Network(
        draw(256, EMBEDDED, scale=0.5), draw(CHUNK * EMBEDDED, FILTERS, scale=0.1), np.zeros(FILTERS, np.float32), output,
    )
    if len(set(good.tolist())) < 2:
        output[:-1] = 0
        return net
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net]
    step, steps = 0, rounds * max(1, len(good) // 32)
    for _ in range(rounds):
        order = rng.permutation(len(good))
        for some in np.array_split(order, max(1, len(order) // 32)):
            step += 1
            for w, slope, (m, v) in zip(net, _gradients(net, texts.take(pa.array(some)), good[some]), moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= 0.02 * (1 - (step - 1) / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: Network, texts: pa.Array, good: np.ndarray) -> list[np.ndarray]:
    (_, data, offsets), *_ = text_blocks(texts, max_bytes=2**40)
    room, at, first = chunked(data, offsets)
    features, where = strongest(net, room, at, first)
    error = ((probability(net, features) - good) / len(good)).astype(np.float32)
    # Only the chunks that gave a strongest response take part.
    slope = error[:, None] * net.output[:FILTERS] * (features[:, :FILTERS] > 0)
    chunks, own = seen(net, room, at[where.ravel()])
    filters = (own.reshape(len(good), FILTERS, -1) * slope[:, :, None]).sum(axis=0).T
    back = (slope[:, :, None] * net.filters.T).reshape(-1, EMBEDDED)
    embedding = np.stack([np.bincount(chunks.ravel(), back[:, k], 256) for k in range(EMBEDDED)], axis=1)
    decay = 1e-4
    return [own + decay * w for own, w in zip((embedding, filters, slope.sum(0), error @ features), net)]


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAIN_TEXTS) -> pa.Table:
    """A bounded sample of labelled texts for ``fit``: text, quality.

    It takes the whole texts of the ``most`` labelled ids with the smallest hashes. Ids with differing
    labels count as good.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id").orderBy("doc_id", "text").limit(most).toArrow()


def score_quality(docs: DataFrame, net: Network, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``name``, the probability (0 to 1) that the row's whole text is good.

    A null text counts as empty and is scored like any other. Rows may repeat; no documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("_text"), SCORED_BYTES):
                score = probability(net, strongest(net, *chunked(data, offsets))[0]).astype(np.float64)
                own = [batch.column(name).slice(first, len(score)) for name in keep]
                yield pa.RecordBatch.from_arrays([*own, pa.array(score)], [*keep, name])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*keep).dtypes)
    return rows.mapInArrow(run, f"{schema}, `{name}` double")


def keep_good(docs: DataFrame, net: Network) -> DataFrame:
    """The rows of ``docs`` that the network accepts, columns unchanged."""
    return score_quality(docs, net, docs.columns, "_quality").where(F.col("_quality") >= THRESHOLD).drop("_quality")
