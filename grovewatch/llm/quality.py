"""Text quality by a small convolutional network over bytes.

A text is read whole, in overlapping chunks of bytes. Learned filters slide over
each chunk and keep their strongest response. Mean and maximum over all chunks
are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovewatch.llm.textarrays import slices, text_buffer

STRIDE, CHUNK = 256, 288
WIDTH, FILTERS = 4, 16
SLICE_BYTES = 1 << 18


def chunks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of CHUNK bytes that begin every STRIDE bytes of each text, with zeros after its end, and each text's first row."""
    sizes = np.diff(starts)
    rows = np.maximum(1, -(-sizes // STRIDE))
    first = np.concatenate([[0], np.cumsum(rows)])
    padded = np.zeros(int(first[-1]) * STRIDE + CHUNK, np.uint8)
    shift = first[:-1] * STRIDE - starts[:-1]
    padded[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    out = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[: int(first[-1]) * STRIDE : STRIDE].copy()
    # The last chunk of a text must not see the next text.
    out[first[1:] - 1, STRIDE:] = 0
    return out, first[:-1]


@dataclass
class ByteNetwork:
    """filters: (WIDTH, 256, FILTERS) responses to each byte at each place; weights of the combined values; bias."""

    filters: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fresh(cls, seed: int) -> "ByteNetwork":
        draw = np.random.default_rng(seed)
        filters = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        filters[:, 0] = 0
        return cls(filters, np.zeros(FILTERS, np.float32), draw.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)

    def pooled(self, rows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each chunk, and its place if asked for."""
        span = CHUNK - WIDTH + 1
        best = np.empty((len(rows), FILTERS), np.float32)
        place = np.empty((len(rows), FILTERS), np.int64) if where else None
        for a in range(0, len(rows), 256):
            part = rows[a : a + 256]
            answer = self.filters[0][part[:, :span]]
            for j in range(1, WIDTH):
                answer += self.filters[j][part[:, j : j + span]]
            best[a : a + 256] = answer.max(axis=1)
            if where:
                place[a : a + 256] = answer.argmax(axis=1)
        return best + self.offset, place

    def combined(self, active: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean and maximum over the chunks of each text."""
        counts = np.diff(np.append(first, len(active)))[:, None]
        return np.hstack([np.add.reduceat(active, first, axis=0) / counts, np.maximum.reduceat(active, first, axis=0)])

    def probability(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if len(starts) < 2:
            return np.empty(0)
        rows, first = chunks(data, starts)
        active = np.tanh(self.pooled(rows)[0])
        return 1 / (1 + np.exp(-(self.combined(active, first) @ self.weights + self.bias).astype(float)))


def train(texts: list[str], labels: np.ndarray, prior: float, epochs: int = 12, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Fit by Adam on both classes with equal weight, then shift the bias to the share ``prior`` of label 1."""
    net, draw = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    data, starts = text_buffer(pa.array(texts, pa.string()))
    labels = np.asarray(labels, np.float32)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6)).astype(np.float32)
    state = [np.zeros_like(x) for x in (net.filters, net.offset, net.weights, np.zeros(1))]
    square = [x.copy() for x in state]
    step = 0
    for _ in range(epochs):
        for pick in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // 32)):
            own = np.concatenate([[0], np.cumsum(np.diff(starts)[pick])])
            rows, first = chunks(np.concatenate([data[starts[i] : starts[i + 1]] for i in pick]), own)
            best, place = net.pooled(rows, where=True)
            active = np.tanh(best)
            values = net.combined(active, first)
            chance = 1 / (1 + np.exp(-(values @ net.weights + net.bias)))
            slope = (chance - labels[pick]) * balance[pick] / len(pick)
            counts = np.diff(np.append(first, len(rows)))
            text = np.repeat(np.arange(len(pick)), counts)
            # The mean passes its slope to all chunks, the maximum to the chunk that has it.
            back = (slope / counts)[text, None] * net.weights[:FILTERS] + slope[text, None] * net.weights[FILTERS:] * (active == values[text, FILTERS:])
            back *= 1 - active**2
            filters = np.zeros_like(net.filters)
            index = np.arange(len(rows))[:, None]
            for j in range(WIDTH):
                np.add.at(filters[j], (rows[index, place + j], np.arange(FILTERS)[None, :]), back)
            filters[:, 0] = 0
            step += 1
            slopes = [filters + 1e-5 * net.filters, back.sum(axis=0), values.T @ slope + 1e-4 * net.weights, np.array([slope.sum()])]
            moves = []
            for k, g in enumerate(slopes):
                state[k] = 0.9 * state[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                moves.append(rate * (state[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8))
            net.filters = (net.filters - moves[0]).astype(np.float32)
            net.offset = (net.offset - moves[1]).astype(np.float32)
            net.weights = (net.weights - moves[2]).astype(np.float32)
            net.bias -= float(moves[3][0])
    prior = min(max(prior, 0.01), 0.99)
    net.bias += float(np.log(prior / (1 - prior)))
    return net


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, each: int, most_bytes: int) -> tuple[list[str], np.ndarray, float]:
    """Whole labelled texts in hash order: at most ``each`` for a label and ``most_bytes`` in all; and the share of label 1."""
    known = labels.where(usable & F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("label") == v).orderBy(order, "doc_id").limit(each) for v in (0, 1)]
    # Two limits bound what is broadcast.
    few = F.broadcast(picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"]))
    found = docs.join(few, "doc_id").select("doc_id", "label", order.alias("order"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    kept, total = {}, 0
    for r in sorted(found.collect(), key=lambda r: (r["order"], r["doc_id"])):
        if total + r["size"] <= most_bytes:
            kept[r["doc_id"]] = r["label"]
            total += r["size"]
    rows = docs.join(F.broadcast(few.where(F.col("doc_id").isin(list(kept)))), "doc_id").select("doc_id", "text", "label").collect() if kept else []
    rows = sorted(rows, key=lambda r: r["doc_id"])
    whole = sum(counts.values())
    return [r["text"] or "" for r in rows], np.array([r["label"] for r in rows]), counts.get(1, 0) / whole if whole else 0.5


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    label: str = "quality",
    threshold: float = 0.3,
    each: int = 1200,
    most_bytes: int = 12 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The probability that a text is of good quality: doc_id, held_out, score and predicted, one row for each row of ``docs``.

    ``held_out`` is a condition on doc_id; labels of such rows are never read.
    The network learns from at most ``each`` texts for a label and
    ``most_bytes`` in all, and sees nothing but their text. Null texts count as
    empty and get a score too. Without labels of both kinds every score is the
    share of label 1.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    marks = labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    out_of_training = F.coalesce(held_out, F.lit(False))
    texts, known, prior = training_sample(rows, marks, ~out_of_training, each, most_bytes)
    net = train(texts, known, prior) if len(set(known.tolist())) == 2 else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            scores = np.full(batch.num_rows, prior)
            if net is not None:
                for a, b in slices(starts, SLICE_BYTES, 2000):
                    scores[a:b] = net.probability(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            columns = [batch.column(0), batch.column(2), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    return rows.withColumn("held_out", out_of_training).mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
