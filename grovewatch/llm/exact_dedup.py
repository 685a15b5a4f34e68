"""Exact duplicates: each distinct text is owned by one document.

Texts are inserted whole into compressed radix (Patricia) tries, which hold a
prefix that several texts share once. A terminal node holds the smallest rank of
the documents with that text and their number. Each task first folds its own rows
into a trie, so a text with many copies leaves a task once. The distinct texts
then meet in partitions by length and content hash. There they come in order, so
all that lies left of the current path in a trie is complete and can leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a task's trie holds before subtrees leave it.
SPILL_BYTES = 48 << 20
#: Memory of a node beside its label.
NODE_BYTES = 300


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    __slots__ = ("label", "children", "rank", "copies")

    def __init__(self, label: bytes, rank: int | None = None, copies: int = 0):
        self.label, self.children, self.rank, self.copies = label, {}, rank, copies


class PatriciaOwners:
    """Radix trie over byte strings whose terminals keep the smallest rank and the number of copies.

    ``held`` estimates the memory of the strings in it.
    """

    def __init__(self):
        self.root = Node(b"")
        self.held = 0

    def insert(self, key: bytes, rank: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held += len(key) - at + NODE_BYTES
            elif not key.startswith(child.label, at):
                n = common(child.label, key[at : at + len(child.label)])
                upper = Node(child.label[:n])
                child.label = child.label[n:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + len(child.label)
        if not node.copies or node.rank is None or rank is not None and rank < node.rank:
            node.rank = rank if rank is not None else node.rank
        node.copies += copies

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        return _subtree(self.root, b"")

    def before(self, key: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove and return all strings but ``key``, of a trie whose strings sort up to ``key``.

        These are the subtrees left of the path to ``key``, and the terminals on
        this path.
        """
        node, at = self.root, 0
        while at < len(key):
            if node.copies:
                yield key[:at], node.rank, node.copies
                node.rank, node.copies = None, 0
            on_path = node.children.get(key[at])
            if on_path is not None and not key.startswith(on_path.label, at):
                on_path = None
            left = [x for x in node.children.values() if x is not on_path]
            node.children = {} if on_path is None else {key[at]: on_path}
            for child in left:
                yield from _subtree(child, key[:at])
            if on_path is None:
                break
            node, at = on_path, at + len(on_path.label)
        self.held = at


def _subtree(node: Node, before: bytes) -> Iterator[tuple[bytes, int | None, int]]:
    stack = [(node, before)]
    while stack:
        node, before = stack.pop()
        key = before + node.label
        if node.copies:
            yield key, node.rank, node.copies
        stack += [(x, key) for x in node.children.values()]


def _fold(in_order: bool, spill_bytes: int):
    """Fold rows (content, rank, copies) into one trie for each task.

    When it holds ``spill_bytes``, subtrees leave the task: if the rows are in
    order of their content, those that are complete, else all of them, whose
    texts may then come again and meet in the next fold. Rows in order give a
    digest in place of the content.
    """

    def batches_of(items: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        while part := list(islice(items, 512)):
            texts, ranks, copies = zip(*part)
            own = pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()) if in_order else pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays([own, pa.array(ranks, pa.int64()), pa.array(copies, pa.int64())], ["digest" if in_order else "content", "rank", "copies"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaOwners()
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                for text, rank, copies in zip(*batch.slice(first, 512).to_pydict().values()):
                    if trie.held > spill_bytes:
                        if in_order:
                            yield from batches_of(trie.before(text))
                        else:
                            yield from batches_of(trie.items())
                            trie = PatriciaOwners()
                    trie.insert(text, rank, copies)
        yield from batches_of(trie.items())

    return fold


def exact_groups(docs: DataFrame, keep: str = "smallest", doc_id: str = "doc_id", text: str = "text", key: Column | None = None, spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """For each document the one that stays of all those with the same text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row for each
    row of ``docs``. ``keep`` names the smallest or the largest identifier as
    the one that stays. Null counts as the empty text. Rows that repeat an
    identifier stay or go together; a null identifier stays only when its
    whole group has none. ``key`` replaces the text by a normalised form. A task's
    trie holds about ``spill_bytes``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    sign = 1 if keep == "smallest" else -1
    content = F.coalesce((docs[text] if key is None else key).cast("string"), F.lit(""))
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), content.alias("content"))
    raw = rows.select(F.encode("content", "UTF-8").alias("content"), (F.col("doc_id") * sign).alias("rank"), F.lit(1).cast("long").alias("copies"))
    distinct = raw.mapInArrow(_fold(False, spill_bytes), "content binary, rank long, copies long")
    owners = (
        distinct.repartition(F.octet_length("content"), F.xxhash64("content"))
        .sortWithinPartitions("content")
        .mapInArrow(_fold(True, spill_bytes), "digest string, rank long, copies long")
        .select("digest", (F.col("rank") * sign).alias("keep_id"), F.col("copies").alias("group_size"))
    )
    return (
        rows.select("doc_id", F.sha2("content", 256).alias("digest"))
        .join(owners, "digest")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
    )
