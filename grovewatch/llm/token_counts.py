"""Token counts of texts and of all their prefixes.

A SentencePiece BPE token never crosses from a word into the blank before the
next one. The count of a prefix that ends with a word is therefore the count of
the prefix one word shorter plus the tokens of that word. These counts are kept
for each text. Within a word the same recurrence runs over characters: a prefix
ends with exactly one token, the longest that stays apart from the token before
it, so its count is that of the shorter prefix plus one. Truncation and budget
questions are answered from the stored counts; the text isn't encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

BLANK = "▁"
#: A run of blanks and the word after it.
PIECE = re.compile(f"[ {BLANK}]+[^ {BLANK}]*")
#: Words that a worker remembers, and the longest word it remembers.
MEMO_WORDS, MEMO_CHARS = 300_000, 64


def check_model(model: bytes) -> None:
    """Refuse a model whose tokens may cross word borders or that rewrites texts."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto.FromString(model)
    rules = spec.normalizer_spec
    crossing = any(BLANK in x.piece.lstrip(BLANK) for x in spec.pieces)
    if spec.trainer_spec.model_type != 2 or crossing or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("prefix counts need a BPE model with an identity normaliser, a leading blank and no token across words")
    if SentencePieceProcessor(model_proto=model).encode("\n", out_type=str) != [BLANK, "<0x0A>"]:
        raise ValueError("prefix counts need a model that spells line breaks as bytes")


class PrefixCounter:
    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.memo: dict[str, int] = {" ": 1, BLANK: 1}
        self.vocabulary: set[str] | None = None
        self.parts = lru_cache(100_000)(self._parts)

    def steps(self, words: list[str]) -> list[int]:
        """Tokens that each word adds to the prefix before it."""
        found = list(map(self.memo.get, words))
        if None in found:
            new = list({w for w, n in zip(words, found) if n is None})
            # The library puts a blank before a text, so a word is given without its first one.
            counts = dict(zip(new, map(len, self.library.encode([w[1:] for w in new], num_threads=1))))
            found = [counts[w] if n is None else n for w, n in zip(words, found)]
            if len(self.memo) > MEMO_WORDS:
                self.memo = {" ": 1, BLANK: 1}
            self.memo.update((w, n) for w, n in counts.items() if len(w) <= MEMO_CHARS)
        return found

    def prefixes(self, text: str) -> "PrefixCounts":
        return PrefixCounts(self, text)

    def _parts(self, text: str) -> tuple[str, ...]:
        """Tokens of a text within a word; the line break keeps it apart from the blank that the library adds."""
        return tuple(self.library.encode("\n" + text, out_type=str)[2:])

    def within(self, word: str) -> list[int]:
        """Token counts of all prefixes of a word that begins with a blank, the empty one first."""
        if self.vocabulary is None:
            self.vocabulary = {self.library.id_to_piece(i) for i in range(self.library.get_piece_size())}
        longest = max(map(len, self.vocabulary))
        word = word.replace(" ", BLANK)
        counts, last = [0], [""]
        for i in range(1, len(word) + 1):
            for size in range(min(i, longest), 0, -1):
                token = word[i - size : i]
                if size > 1 and token not in self.vocabulary:
                    continue
                own, before = self.parts(token), last[i - size]
                if (size == 1 or len(own) == 1) and (not before or self.parts(before + token) == self.parts(before) + own):
                    counts.append(counts[i - size] + len(own))
                    last.append(token)
                    break
        return counts


class PrefixCounts:
    """Exact token counts of every prefix of one text."""

    def __init__(self, counter: PrefixCounter, text: str):
        self.counter, self.length = counter, len(text)
        self.words = PIECE.findall(" " + text) if text else []
        self.counts = np.cumsum([0, *counter.steps(self.words)])

    @property
    def total(self) -> int:
        return int(self.counts[-1])

    def at(self, chars: int) -> int:
        """Tokens of the first ``chars`` characters."""
        if chars <= 0 or not self.length:
            return 0
        ends = np.cumsum([len(w) for w in self.words]) - 1
        k = int(np.searchsorted(ends, min(chars, self.length)))
        if ends[k] == chars or chars >= self.length:
            return int(self.counts[k + 1])
        return int(self.counts[k]) + self.counter.within(self.words[k])[len(self.words[k]) - int(ends[k] - chars)]

    def fitting(self, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens."""
        if self.total <= budget:
            return self.length
        k = int(np.searchsorted(self.counts, budget, "right")) - 1
        done = sum(map(len, self.words[:k])) - 1
        inner = self.counter.within(self.words[k])
        return max(0, done + max(i for i, n in enumerate(inner) if self.counts[k] + n <= budget))


@lru_cache(2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of each text, whether it exceeds ``limit`` tokens, and the characters that fit in them.

    One row for each row of ``docs``, repeated ones too. Null texts count as
    empty, with 0 tokens. ``model`` is the content of a SentencePiece file.
    """
    check_model(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            totals, fit = [], []
            for first in range(0, len(texts), 256):
                for x in texts.slice(first, 256).to_pylist():
                    found = counter.prefixes(x)
                    totals.append(found.total)
                    fit.append(found.fitting(limit))
            n = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), n, pc.greater(n, limit), pa.array(fit, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_limit"],
            )

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long")


def with_token_counts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with n_tokens, the tokens of each text, in place of the text. Null texts have 0."""
    others = [c for c in docs.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _counter(model).library
        for batch in batches:
            n = pa.array([len(library.encode(x.as_py() or "")) for x in batch.column(len(others))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], n], [*others, "n_tokens"])

    rows = docs.select(*others, docs[text].cast("string").alias(text))
    return rows.mapInArrow(count, StructType([*rows.schema.fields[:-1], StructField("n_tokens", LongType())]))


def with_token_ids(pieces: DataFrame, docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``pieces`` of texts with their ``token_ids``, so that they can be used without the texts.

    A piece has ``doc_id``, ``start_token`` and ``n_tokens``; its text is that of
    any row of ``docs`` with this identifier, a null one too. Each text is encoded
    once, however many pieces it has. Pieces without tokens get an empty list.
    """
    own, key = pieces.columns, F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key")
    listed = pieces.select(key, F.struct(*own).alias("piece")).groupBy("key").agg(F.collect_list("piece").alias("pieces"))
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text")).select(key, "text").dropDuplicates(["key"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _counter(model).library
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = batch.slice(first, 64)
                lists = rows.column(1)
                flat = lists.flatten()
                starts, sizes = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("start_token", "n_tokens"))
                parts, at = [], 0
                for x, n in zip(rows.column(0), pc.list_value_length(lists).to_pylist()):
                    ids = np.array(library.encode(x.as_py() or ""), np.int32)
                    parts += [ids[a : a + m] for a, m in zip(starts[at : at + n], sizes[at : at + n])]
                    at += n
                ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.empty(0, np.int32)))
                yield pa.RecordBatch.from_arrays([*flat.flatten(), tokens], [*own, "token_ids"])

    fields = StructType([*pieces.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    return texts.join(listed, "key").select("text", "pieces").mapInArrow(encode, fields)
