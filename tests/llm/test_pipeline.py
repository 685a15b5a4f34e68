"""The whole pipeline on made-up documents of known kinds."""

from __future__ import annotations

import random
from collections import Counter

import sentencepiece

import corpus_pipeline
from grovewatch.llm import jobs


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, tmp_path):
    draw = random.Random(8)
    sentence = lambda n: " ".join("".join(draw.choice(["th", "er", "on", "an", "re"]) for _ in range(draw.randrange(1, 5))) for _ in range(n))
    shared = sentence(80)
    rows, labels = [], []
    for i in range(400):
        text = "\n".join(sentence(40) for _ in range(3))
        if i % 10 == 0:
            text = " ".join(w + "%%%" for w in text.split())
        elif i in (11, 12, 13):
            text = f"{text}\n{shared}\nthe end {i}"
        labels.append((i, int(i % 10 != 0)))
        rows.append((i, text, "en" if i % 3 else "de", f"s{i % 4}", len(text)))
    near = rows[21][1].split(" ")
    near[50] = "changed"
    rows += [(900, " ".join(near), "en", "s1", 0), (901, None, None, None, None), (902, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id: r for r in docs.collect()})
        assert name == "packing" or docs.columns == columns
    quality, lines, classes, mixed, packed = kept
    clean = {i for i in range(400) if i % 10}
    assert not {i for i in quality if i < 400} - clean and len(clean - set(quality)) <= 2
    assert [shared in lines[i].text for i in (11, 12, 13)] == [True, False, False]
    assert lines[12].n_chars == len(lines[12].text)
    assert 21 in classes and 900 not in classes and len(classes) >= 355
    assert set(classes) == set(mixed) == set(packed)

    # Every sequence can be built from the result alone.
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_model())
    ids = {i: library.encode(r.text or "") for i, r in mixed.items()}
    sequences = {}
    for r in docs.collect():
        assert r.token_ids == ids[r.doc_id][r.start_token : r.start_token + r.n_tokens]
        if r.sequence_id is not None:
            sequences.setdefault(r.sequence_id, {})[r.offset] = r.token_ids
    for parts in sequences.values():
        places = sorted(parts)
        assert places == [sum(len(parts[p]) for p in places[:k]) for k in range(len(places))]
        assert sum(map(len, parts.values())) <= 4096
    times = Counter(r.doc_id for r in spark.read.parquet(f"{tmp_path}/source mix").collect())
    assert sum(len(x) for parts in sequences.values() for x in parts.values()) == sum(n * len(ids[i]) for i, n in times.items())


def test_mix_reaches_its_weights_and_keeps_every_document(spark):
    # Words: short 8,000, medium 90,000, long 20,000; the weights are 1, 3 and 2.
    sizes = [100] * 80 + [300] * 300 + [2500] * 8
    rows = [(i, "word " * n, "de" if i % 10 == 0 else "en", "s") for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    used = [r.doc_id for r in corpus_pipeline.mixed_to_weights(spark, docs, "").select("doc_id").collect()]
    assert set(used) == set(range(len(sizes)))
    words = {n: sum(sizes[i] for i in used if sizes[i] == n) for n in (100, 300, 2500)}
    for n, weight in ((100, 1), (300, 3), (2500, 2)):
        assert abs(words[n] / sum(words.values()) - weight / 6) < 0.02
