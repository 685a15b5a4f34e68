"""Probability of texts under a word-pair model kept in Elias-Fano tries.

The corpus is dealt twice: documents into blocks, words and pairs into shards. A
block sends each shard its distinct words and pairs with their numbers in the
training texts. A shard adds the numbers of all blocks, builds its part of the
model and answers each block in the order of its request. So no task holds the
whole vocabulary, and a frequent word costs one entry for each block.

The trie has two levels. Contexts and, for each of them, its next words are
monotone sequences, stored as Elias-Fano codes: low bits as they are, high bits
in unary. Pointers from a context to its next words are monotone too. The number
of each pair is kept as one byte on a logarithmic scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovewatch.llm.textarrays import mix, word_hashes

#: Stands for the end of a text, and for what is before its first word.
END = np.uint64(0x5DEECE66D1CE4E5B)
#: Steps of one byte for a doubling of a pair's number.
STEPS = 6


class EliasFano:
    """A sorted sequence of whole numbers: whole low bytes of each, and the rest in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        values = values.astype(np.uint64)
        self.n = len(values)
        # Rounded up: the unary part then has no more zeros than there are values.
        self.low_bytes = -(-max(0, (universe // max(self.n, 1)).bit_length() - 1) // 8)
        self.shift = np.uint64(8 * self.low_bytes)
        self.low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes])
        high = (values >> self.shift).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.n else 0
        bits = np.zeros(self.n + self.buckets, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = np.packbits(bits)

    def opened(self) -> "EliasFano":
        """Find where each high part begins, once for many searches."""
        bits = np.unpackbits(self.high, count=self.n + self.buckets)
        zeros = np.flatnonzero(bits == 0)
        self.begin = np.concatenate([[0], zeros - np.arange(self.buckets)]).astype(np.int64)
        return self

    def values(self, at: np.ndarray) -> np.ndarray:
        """The low parts at the given positions."""
        out = np.zeros(len(at), np.uint64)
        for j in range(self.low_bytes):
            out |= self.low[at, j].astype(np.uint64) << np.uint64(8 * j)
        return out

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first value not below each wanted one, and whether it is equal."""
        if not self.n:
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        high = (wanted >> self.shift).astype(np.int64)
        inside = high < self.buckets
        high = np.minimum(high, self.buckets - 1)
        low = wanted & np.uint64((1 << int(self.shift)) - 1)
        left, end = self.begin[high], self.begin[high + 1]
        right = end.copy()
        while (live := np.flatnonzero(left < right)).size:
            middle = (left[live] + right[live]) // 2
            less = self.values(middle) < low[live]
            left[live] = np.where(less, middle + 1, left[live])
            right[live] = np.where(less, right[live], middle)
        found = inside & (left < end)
        found[found] = self.values(left[found]) == low[found]
        return np.where(inside, left, self.n), found


class PairTrie:
    """Numbers of word pairs: contexts, pointers to their next words, next words, and one byte for each pair."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, numbers: np.ndarray):
        """Pairs of 40-bit numbers, sorted by context, then by word."""
        first = np.flatnonzero(np.diff(contexts, prepend=contexts[:1] ^ np.uint64(1))) if len(contexts) else np.empty(0, np.int64)
        self.contexts = EliasFano(contexts[first], 1 << 40)
        self.pointers = EliasFano(first, len(contexts) + 1)
        # A next word is stored relative to its context, whose rank makes the whole level monotone.
        rank = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(contexts))))
        self.words = EliasFano((rank.astype(np.uint64) << np.uint64(40)) | words, max(1, len(first)) << 40)
        self.marks = 1 + np.minimum(254, np.round(np.log2(np.maximum(numbers, 1)) * STEPS)).astype(np.uint8)
        for level in (self.contexts, self.pointers, self.words):
            level.opened()

    def lookup(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """One byte for each pair: 0 if unknown."""
        rank, known = self.contexts.successor(contexts)
        at, same = self.words.successor((rank.astype(np.uint64) << np.uint64(40)) | words)
        hit = known & same
        out = np.zeros(len(contexts), np.uint8)
        out[hit] = self.marks[at[hit]]
        return out


def pair_number(marks: np.ndarray) -> np.ndarray:
    """The number that a byte stands for, within 6 %."""
    return np.where(marks > 0, 2.0 ** ((marks.astype(float) - 1) / STEPS), 0.0)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place of each value among them in 32 bits."""
    found, place = np.unique(values, return_inverse=True)
    return found, place.astype(np.int32)


def _packed(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """40-bit numbers as their upper 32 and lower 8 bits."""
    return (x >> np.uint64(8)).astype(np.uint32), x.astype(np.uint8)


class Block:
    """Distinct words and pairs of a block of texts, in the order of the shards that know them."""

    def __init__(self, table: pa.Table, shards: int):
        hashes, counts = word_hashes(table.column("text"), lower=True)
        self.sizes = counts + 1
        ends = np.cumsum(self.sizes)
        tokens = np.full(int(ends[-1]) if len(ends) else 0, END)
        inner = np.ones(len(tokens), bool)
        inner[ends - 1] = False
        tokens[inner] = hashes
        self.words, self.word_of = _distinct(tokens)
        del tokens, inner, hashes
        before = np.empty(len(self.word_of), np.int32)
        before[1:] = self.word_of[:-1]
        before[ends - self.sizes] = np.searchsorted(self.words, END)
        self.before = before
        keys, self.pair_of = _distinct((before.astype(np.int64) << 32) | self.word_of)
        # 40 bits of each word are enough to tell the pairs of a shard apart.
        self.contexts, self.nexts = (self.words[k] >> np.uint64(24) for k in (keys >> 32, keys & 0xFFFFFFFF))
        self.training = np.repeat(~table.column("held_out").to_numpy(), self.sizes)
        n = np.uint64(shards)
        self.word_order = self._dealt(mix(self.words) % n, shards)
        self.pair_order = self._dealt(mix(self.contexts + self.nexts * np.uint64(0x9E3779B97F4A7C15)) % n, shards)

    @staticmethod
    def _dealt(shard: np.ndarray, shards: int) -> list[np.ndarray]:
        order = np.argsort(shard.astype(np.int32), kind="stable")
        return np.split(order, np.searchsorted(shard[order], np.arange(1, shards, dtype=np.uint64)))


def _request(shards: int):
    def request(table: pa.Table) -> pa.Table:
        block = Block(table, shards)
        words = np.bincount(block.word_of, block.training, len(block.words)).astype(np.int32)
        pairs = np.bincount(block.pair_of, block.training, len(block.contexts)).astype(np.int32)
        rows = {x: [] for x in ("shard", "words", "word_numbers", "context_high", "context_low", "fans", "next_high", "next_low", "pair_numbers")}
        for shard, (w, p) in enumerate(zip(block.word_order, block.pair_order)):
            contexts, fans = np.unique(block.contexts[p], return_counts=True)
            values = (shard, block.words[w], words[w], *_halves(contexts), fans.astype(np.int32), *_halves(block.nexts[p]), pairs[p])
            for column, x in zip(rows.values(), values):
                column.append(x if isinstance(x, int) else _packed(x))
        own = pa.array([table.column("block")[0].as_py()] * shards, pa.int64())
        types = [pa.int64(), *[pa.binary()] * 8]
        return pa.table([own, *[pa.array(v, t) for v, t in zip(rows.values(), types)]], names=["block", *rows])

    return request


REQUEST = "block long, shard long, words binary, word_numbers binary, context_high binary, context_low binary, fans binary, next_high binary, next_low binary, pair_numbers binary"
ANSWER = "block long, shard long, word_numbers binary, pair_marks binary, tokens long, distinct long, pairs_once long"


def _answer(table: pa.Table) -> pa.Table:
    """Add up a shard's numbers over all blocks, build its tries and answer every block."""
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
    words, numbers = read("words", np.uint64), read("word_numbers", np.int32)
    every, place = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(place, np.concatenate(numbers), len(every)).astype(np.int64)
    own_words = np.split(total[place], np.cumsum([len(w) for w in words])[:-1])
    whole = lambda name: [(h.astype(np.uint64) << np.uint64(8)) | low for h, low in zip(read(f"{name}_high", np.uint32), read(f"{name}_low", np.uint8))]
    contexts, nexts = [np.repeat(c, f) for c, f in zip(whole("context"), read("fans", np.int32))], whole("next")
    seen = np.concatenate(read("pair_numbers", np.int32))
    c, w = np.concatenate(contexts)[seen > 0], np.concatenate(nexts)[seen > 0]
    order = np.lexsort((w, c))
    c, w, seen = c[order], w[order], seen[seen > 0][order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(c) != 0) | (np.diff(w) != 0)])) if len(c) else np.empty(0, np.int64)
    sums = np.add.reduceat(seen.astype(np.int64), first) if len(first) else np.empty(0, np.int64)
    trie = PairTrie(c[first], w[first], sums)
    marks = [_packed(trie.lookup(a, b)) for a, b in zip(contexts, nexts)]
    n = len(words)
    columns = [table.column("block"), table.column("shard"), pa.array([_packed(x) for x in own_words], pa.binary()), pa.array(marks, pa.binary())]
    columns += [pa.array([int(x)] * n, pa.int64()) for x in (total.sum(), np.count_nonzero(total), np.count_nonzero(sums == 1))]
    return pa.table(columns, names=["block", "shard", "word_numbers", "pair_marks", "tokens", "distinct", "pairs_once"])


def _score(shards: int):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, shards)
        words, marks = np.zeros(len(block.words)), np.zeros(len(block.contexts), np.uint8)
        for shard, w, p in zip(*(answers.column(c).to_pylist() for c in ("shard", "word_numbers", "pair_marks"))):
            words[block.word_order[shard]] = np.frombuffer(w, np.int64)
            marks[block.pair_order[shard]] = np.frombuffer(p, np.uint8)
        tokens, distinct, once = (sum(answers.column(c).to_pylist()) for c in ("tokens", "distinct", "pairs_once"))
        single = (words + 1) / (tokens + distinct + 1)
        # New pairs are as likely as pairs that would be new if left out once.
        new = min(max(once / max(tokens, 1), 0.05), 0.95)
        context = words[block.before]
        pair = np.minimum(pair_number(marks)[block.pair_of], context)
        chance = np.where(context > 0, new * single[block.word_of] + (1 - new) * pair / np.maximum(context, 1), single[block.word_of])
        text = np.repeat(np.arange(table.num_rows), block.sizes)
        per_text = lambda x: np.bincount(text, x, table.num_rows)
        columns = [table.column("doc_id"), table.column("held_out"), pa.array(block.sizes), pa.array(per_text(words[block.word_of] > 0).astype(np.int64)), pa.array([tokens] * table.num_rows, pa.int64())]
        columns += [pa.array(per_text(np.log10(single)[block.word_of])), pa.array(per_text(np.log10(chance)))]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def text_scores(docs: DataFrame, held_out: Column, block_bytes: int = 8 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of whole texts: one row for each row of ``docs``.

    Tokens are words, lower-cased in A-Z and parted by white space, and one end
    for each text. base_score adds one to the number of every token in the
    training texts; score also looks at the word before. Texts that ``held_out``
    marks are scored but not learned from. Null texts count as empty and have
    only the end.
    """
    size = F.octet_length("text")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = max(1, -(-(rows.agg(F.sum(size)).first()[0] or 0) // block_bytes))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(_request(blocks), REQUEST)
    answers = asked.groupBy("shard").applyInArrow(_answer, ANSWER)
    fields = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(blocks), fields)
