"""Packing documents into training sequences of fixed length.

Best fit under constraints: a sequence takes a piece only if it has no other
document of the same duplicate cluster and the piece's source doesn't exceed its
part of the sequence. Open sequences are ordered by the room they have left and
carry bitmaps of closed sources and of clusters; the search starts at the
smallest sufficient room and goes on to the next until one is compatible.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bins:
    """Open sequences by their remaining room."""

    def __init__(self, capacity: int, source_part: float, shares: dict[int, float] | None = None):
        self.capacity, self.part, self.shares = capacity, source_part, shares or {}
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a sequence has r tokens left
        self.closed: list[int] = []  # sources at their limit
        self.clusters: list[int] = []
        self.used: list[dict[int, int]] = []

    def most(self, source: int) -> float:
        """Tokens that a source may give: its part, or its share of all tokens if that is larger."""
        return self.capacity * max(self.part, self.shares.get(source, 0.0))

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """The tightest compatible sequence and the offset in it; a new one if there is none."""
        wanted, ahead, most = 1 << source, self.rooms >> size << size, self.most(source)
        while ahead:
            room = (ahead & -ahead).bit_length() - 1
            for k, own in enumerate(self.by_room[room]):
                used = self.used[own].get(source, 0)
                if not (self.closed[own] & wanted or self.clusters[own] & cluster or used and used + size > most):
                    self.by_room[room].pop(k)
                    if not self.by_room[room]:
                        self.rooms ^= 1 << room
                    return self._add(own, room, size, source, cluster)
            ahead &= ahead - 1
        self.closed.append(0)
        self.clusters.append(0)
        self.used.append({})
        return self._add(len(self.used) - 1, self.capacity, size, source, cluster)

    def _add(self, own: int, room: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        used = self.used[own][source] = self.used[own].get(source, 0) + size
        if used >= self.most(source):
            self.closed[own] |= 1 << source
        self.clusters[own] |= cluster
        if left := room - size:
            self.by_room[left].append(own)
            self.rooms |= 1 << left
        return own, self.capacity - room


def _pack(capacity: int, source_part: float):
    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["tokens", "doc_id", "cluster"], ascending=[False, True, True], kind="stable")
        sources = pd.factorize(block["source"].fillna(""))[0]
        groups, inverse, copies = np.unique(block["cluster"].to_numpy(), return_inverse=True, return_counts=True)
        # Only clusters with several documents here can clash, so only they need a bit.
        bit = np.where(copies > 1, np.cumsum(copies > 1), 0)[inverse]
        tokens_of = np.bincount(sources, weights=block["tokens"])
        bins, rows = Bins(capacity, source_part, dict(enumerate(tokens_of / max(tokens_of.sum(), 1)))), []
        for doc, tokens, source, cluster in zip(block["doc_id"], block["tokens"], sources, bit):
            start, piece = 0, 0
            while start < tokens or not tokens and not piece:
                size = min(capacity, tokens - start)
                own, offset = bins.place(size, int(source), 1 << int(cluster) if cluster else 0) if size else (-1, 0)
                rows.append((doc, piece, start, size, own, offset))
                start, piece = start + size, piece + 1
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start_token", "n_tokens", "bin", "offset"])
        out.insert(0, "block", block["block"].iloc[0])
        return out

    return pack


def pack_documents(
    docs: DataFrame,
    tokens: Column,
    cluster: Column,
    capacity: int = 4096,
    source_part: float = 0.5,
    block_tokens: int = 4_000_000,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Where each document goes: one row for each piece of a document, by sequence.

    Returns sequence_id (block and number), doc_id, piece, start_token,
    n_tokens and offset in the sequence. Documents longer than ``capacity``
    are cut into pieces. A source gives at most ``source_part`` of a sequence, or
    its share of all tokens if that is larger, unless one piece alone exceeds it; two documents with the same ``cluster``
    never share a sequence. Documents without tokens, null texts too, get one
    row with a null sequence. Documents are dealt at random into blocks of about
    ``block_tokens`` tokens, each packed by one task.
    """
    slim = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(cluster, F.lit(0)).cast("long").alias("cluster"),
    )
    total = slim.agg(F.sum("tokens")).first()[0] or 0
    blocks = max(1, -(-total // block_tokens))
    dealt = slim.withColumn("block", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(blocks)))
    fields = "block long, doc_id long, piece int, start_token long, n_tokens long, bin long, offset long"
    packed = dealt.groupBy("block").applyInPandas(_pack(capacity, source_part), fields)
    return packed.select(
        F.when(F.col("bin") >= 0, F.concat_ws("-", "block", "bin")).alias("sequence_id"), "doc_id", "piece", "start_token", "n_tokens", F.when(F.col("bin") >= 0, F.col("offset")).alias("offset")
    )
