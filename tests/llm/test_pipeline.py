"""The corpus pipeline on a small folder of tables. All texts are made up for the test."""

from __future__ import annotations

import tempfile
from random import Random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    draw = Random(7)
    words = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    copy = [draw.choice(words) for _ in range(200)]
    passage = " ".join(draw.choice(words) for _ in range(60))
    texts = [None, "", " ", "short"]
    for i in range(40):  # near copies hold a third of all documents
        texts.append(" ".join([*copy[:i * 5], f"new{i}", *copy[i * 5:]]))
    for i in range(80):
        own = " ".join(draw.choice(words) for _ in range(60))
        texts.append(f"{own} � {i} {passage} é" if i % 20 == 0 else f"{own} awful insult" if i % 4 == 1 else own)
    return [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]


def test_stages_keep_clean_documents_and_their_text(spark, tokenizers_dir):
    rows = made_up_documents()
    root = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int("insult" in t)) for i, t, *_ in rows if t]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")

    assert corpus_pipeline.drop_toxic(spark, docs, root).columns == docs.columns
    kept = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 1, 2, 3, 4, *range(44, 124)]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, kept, root).collect()}
    assert len(cut) == 85
    for i, text, *_ in rows:
        if i in cut and i >= 44 and (i - 44) % 20 == 0:  # the passage goes, the character before it stays
            assert cut[i].text.startswith(text[:300]) and "�" in cut[i].text and len(cut[i].text) < 500
        elif i in cut:
            assert (cut[i].text or "") == (text or "")
            assert cut[i].n_chars == len(text or "")
    assert corpus_pipeline.run(spark, root).count() > 0


def test_empty_table(spark, tokenizers_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.pack):
        assert stage(spark, docs, "").count() == 0
