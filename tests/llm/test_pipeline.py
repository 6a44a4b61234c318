"""The whole pipeline on a small corpus with known answers."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from foldwise.llm import vocab


def test_stages_keep_what_they_should(spark, tmp_out):
    # Documents made up for the test, with a credential, copies and a shared passage.
    rng = np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]
    prose = lambda n: " ".join(rng.choice(words, n)).capitalize() + "."
    passage, own = prose(80), [prose(60) for _ in range(40)]
    texts = dict(enumerate(own)) | {50: own[3], 51: own[4] + " Too.", 52: prose(60) + " " + passage + " é",
                                    53: prose(50) + " " + passage, 54: prose(30) + " password = hunter2-x9",
                                    55: None, 56: "", 57: passage + " " + prose(5)}
    rows = [(i, t, "en", "s", len(t or ""), 1, 2) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id int, spans int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_out}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_out}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_out)
        assert docs.columns == schema.replace(",", "").split()[::2]
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert set(seen["quality classifier"]) == set(texts)
    assert set(seen["n-gram Jaccard join"]) == set(texts) - {50, 51}
    cut = seen["suffix-array dedup"]
    assert passage in cut[52].text and passage not in cut[53].text and cut[53].n_chars == len(cut[53].text)
    assert all(cut[i].text == (texts[i] or "") for i in (*range(40), 52, 54, 55, 56))
    hidden = seen["secret scans"]
    assert "hunter2" not in hidden[54].text and all(hidden[i].text == cut[i].text for i in cut if i != 54)
    packed = corpus_pipeline.run(spark, tmp_out).collect()
    coder = vocab.encoder(vocab.tokenizer_path("word_bpe_49k.json"), False)
    assert {r.doc_id: r.length for r in packed} == {
        i: len(coder.library_ids(r.text or "")) + 1 for i, r in hidden.items()}


def test_empty_tables(spark, tmp_out):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_out}/labels.parquet")
    assert corpus_pipeline.run(spark, tmp_out).count() == 0
