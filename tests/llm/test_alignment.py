"""Alignment of two tokenizers against an alignment made token by token."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from genmix.llm import alignment
from genmix.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, groups string"


def brute_force(texts, a_path, b_path):
    a_file, b_file = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a_file.encode_special_tokens = True
    characters = alignment.byte_characters()
    linked, found = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_file.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_file.encode(text) if text else []
        a_bytes = [bytes(characters[c] for c in a_file.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_file.id_to_piece(i)[3:5], 16)]) if b_file.is_byte(i)
                   else b_file.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j])]
        cuts = sorted(set(a_ends.tolist()) & set(b_ends.tolist()))
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if low < e <= high)
                           for ids, ends in ((a, a_ends), (b, b_ends)))
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        linked.append(links)
        found.append([len(a), len(b), len(groups), len(links), ";".join(groups)])
    counts = Counter(pair for links in linked for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    return counts, [(i, *f[:4], sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), f[4])
                    for i, (f, links) in enumerate(zip(found, linked, strict=True))]


@pytest.mark.parametrize("broadcast", [True, False])
def test_alignment_equals_brute_force(spark, odd_texts, tokenizers_dir, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 1_000_000 if broadcast else 0)
    monkeypatch.setattr(alignment, "BUCKET_PAIRS", 1_000_000 if broadcast else 50)
    monkeypatch.setattr(alignment, "PART_ROWS", 1_000_000 if broadcast else 2)
    texts = [t if t is None or len(t) < 3000 else t[:1500] for t in odd_texts] + ["a ", " a", "x▁y", "\t\na  b", "<s> <unk>"]
    paths = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    counted = alignment.count_pairs(alignment.encoded(docs, *paths), *paths)
    counts, expected = brute_force(texts, *paths)
    assert {((r.a_id, r.b_id), r.n) for r in counted.counts.collect()} == set(counts.items())
    assert sorted(map(tuple, alignment.align(docs, *paths, counted=counted).collect())) == expected


def test_no_documents(spark, tokenizers_dir):
    paths = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"
    assert not alignment.align(spark.createDataFrame([], SCHEMA), *paths).collect()
    row = alignment.align(spark.createDataFrame([(1, None, None)], SCHEMA), *paths).first()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "")


def test_every_key_gets_its_own_number():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 40, 100_000).astype(np.uint64))
    function = PerfectHash.build(keys)
    assert np.array_equal(np.sort(function.number(keys)), np.arange(len(keys)))
    assert PerfectHash.build(keys[:0]).size == 0
    with pytest.raises(ValueError):
        PerfectHash.build(np.zeros(2, np.uint64))
