import os

import pytest
import sentencepiece

from grovewatch.llm.token_counts import PrefixCounter, token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "two  blanks   and\n\nlines \n", "▁under▁scores", "tab\tand\rreturn);\r\n", "Ünïcödé žluťoučký 漢字かな 🙂🙂 ß",
    "<s> special </s> <unk>", "x" * 3000, "\x00 null", "the quick brown fox jumps over the lazy dog " * 30, "!!!???...,,,", "    indented()\n        code[1:2]",
]


def test_counts_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, None), (3, "again")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_tokens string")
    got = token_counts(docs, model, limit=20).collect()
    want = sorted((i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 20) for i, t in rows)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == want


def test_every_prefix_is_exact(model):
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), PrefixCounter(model)
    for text in TEXTS:
        text = (text or "")[:120]
        stored = counter.prefixes(text)
        exact = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert [stored.at(i) for i in range(len(text) + 1)] == exact, text
        for budget in (0, 1, 5, 17):
            assert stored.fitting(budget) == max(i for i, n in enumerate(exact) if n <= budget), (text, budget)


def test_real_documents_and_empty_table(spark, data_dir, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    want = {r.doc_id: len(library.encode(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, model).collect()} == want
    assert token_counts(docs.limit(0), model).count() == 0
