"""Text operators against the tokenizers library and brute force."""

from __future__ import annotations

import base64
import math
import re
import time
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from genmix.llm import bpe, licenses, likelihood, near_text, packing, repeats, toxicity

SCHEMA = "doc_id long, text string, start string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)


def test_encoding_equals_library_and_decodes(spark, odd_texts, tokenizers_dir):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = f"{tokenizers_dir}/{name}"
        own = Tokenizer.from_file(path)
        rows = bpe.decode(bpe.encode(table(spark, odd_texts), path), path).collect()
        assert len(rows) == len(odd_texts)
        for row in rows:
            ids = own.encode(row.text or "", add_special_tokens=False).ids
            assert row.ids == ids
            assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_once(spark, odd_texts, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    own = Tokenizer.from_file(path)
    rows = packing.pack_documents(table(spark, odd_texts).coalesce(1), path, sequence_tokens=64).collect()
    documents, sequences = {}, {}
    for row in rows:
        ids = memoryview(bytes(row.ids)).cast("I").tolist()
        assert len(ids) == row.length
        documents.setdefault(row.doc_id, []).append((row.start, ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(odd_texts):
        joined = [i for _, ids in sorted(documents[doc_id]) for i in ids]
        assert joined == [*own.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_repeats_match_brute_force(spark, odd_texts, monkeypatch):
    length = 30
    data = [(t or "").encode() for t in odd_texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for most in (repeats.SORTED_BYTES, 100):  # the second sends all groups to the count by hash
        monkeypatch.setattr(repeats, "SORTED_BYTES", most)
        rows = repeats.remove_repeats(table(spark, odd_texts), length=length).collect()
        assert len(rows) == len(data)
        for row in rows:
            text, covered = data[row.doc_id], set()
            for i in range(len(text) - length + 1):
                if count[text[i:i + length]] > 1:
                    covered.update(range(i, i + length))
            assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in covered)


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rows = near_text.near_duplicates(table(spark, odd_texts), width=2).collect()
    sets = []
    for text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    lower = [r for r in sorted(rows, key=lambda r: r.doc_id)]
    assert [r.component_id for r in lower] == component
    assert [r.n_shingles for r in lower] == [len(s) for s in sets]


def test_trees_reach_the_target_recall():
    def nodes(tokens, tree, levels=3):
        found = np.full((len(tokens), 1), near_text.mix(np.array([tree], np.uint64))[0])
        for _ in range(levels):
            found = np.concatenate([near_text.branches(node, tokens) for node in found.T], axis=1)
        return found

    draw = np.random.default_rng(3)
    for similarity in (0.6, 0.8, 0.95):
        one, new = draw.integers(0, 1 << 16, (2, 20_000, near_text.TOKENS), dtype=np.uint16)
        other = np.where(draw.random(one.shape) < similarity, one, new)
        met = np.zeros(len(one), bool)
        for tree in range(near_text.trees_needed(similarity)):
            met |= (nodes(one, tree)[:, :, None] == nodes(other, tree)[:, None]).any((1, 2))
        alike = (one == other).sum(1) >= near_text.tokens_shared(similarity)
        assert (met & alike).mean() > 0.999
    assert near_text.trees_needed(0.6) > near_text.trees_needed(0.8) > near_text.trees_needed(0.95)
    assert near_text.trees_needed(1.0) == 1


def test_licence_notices(spark):
    texts = ["some prose\nReleased under the MIT license\nmore", "This is about licences.", None, "",
             "Licensed under CC BY-NC 4.0."]
    rows = licenses.scan(table(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(0, "MIT"), (4, "CC-BY-NC-4.0")}


def test_licence_notice_stated_many_times_in_one_paragraph(spark):
    grant = next(notice for _, notice in licenses.TEMPLATES if notice.startswith("Permission is hereby"))
    rows = licenses.scan(table(spark, [" ".join([grant] * 5)])).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "MIT")]


def test_licence_scan_of_a_very_long_text_of_notices(spark):
    notices = [n for _, n in licenses.TEMPLATES if "MIT License." in n or "may not use" in n]
    text = "\n".join(notices * (1_000_000 // len("\n".join(notices))))
    begin = time.monotonic()
    rows = licenses.scan(table(spark, [text, None, notices[0]])).collect()
    assert {(r.doc_id, r.license, r.n_notices) for r in rows} == {(0, "MIT", 2), (0, "Apache-2.0", 1), (2, "MIT", 1)}
    assert time.monotonic() - begin < 120  # comparing notices with each other would take hours


def test_licence_notices_within_other_text(spark):
    # Names and surrounding sentences are made up for the test.
    conditions = licenses.BSD_CONDITIONS.replace(". ", ".\n")
    texts = ["Copyright (c) 2020 Jane Doe. Released under the MIT License.",
             "See the docs. Licensed under CC BY-NC 4.0. All else follows.",
             f"Copyright Jane Doe\n\n{conditions}\n\nThis software is provided as is.",
             "Licensed under the MIT License. " + "-" * 3000 + " Licensed under the BSD 2-Clause License.",
             "\n".join(n for _, n in licenses.TEMPLATES if "Neither the name" in n)]
    found = {(r.doc_id, r.license) for r in licenses.scan(table(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "BSD-2-Clause"), (3, "MIT"),
                     (3, "BSD-2-Clause"), (4, "BSD-3-Clause")}


def test_licence_notices_equal_comparison_with_every_template(spark):
    def split(text):
        return re.findall(r"[^\W_]+", text.lower())

    def compared(own, other):
        a, b = set(zip(own, own[1:])), set(zip(other, other[1:]))
        return len(a & b), 2 * len(a & b) / (len(a) + len(b))

    # Notices with words dropped, replaced or added are made up for the test.
    random = Random(5)
    texts = []
    for _, notice in licenses.TEMPLATES * 12:
        own = notice.split()
        for _ in range(random.randint(0, max(1, len(own) // 5))):
            at = random.randrange(len(own))
            own[at:at + random.randint(0, 1)] = random.choice([[], ["other"], ["some", "license"]])
            own = own or ["none"]
        texts.append(" ".join(own))
    expected, alike = set(), set()
    for i, text in enumerate(texts):
        own, runs = split(text), set()
        for name, notice in licenses.TEMPLATES:
            other = split(notice)
            if compared(own, other)[1] >= 0.8:
                alike.add(i)
            for first, last in {(0, len(own)), *((k, k + len(other)) for k in range(len(own) - len(other) + 1))}:
                shared, dice = compared(own[first:last], other)
                if dice >= 0.8:
                    runs.add((-dice * shared, name, first, last, dice))
        taken = []
        for run in sorted(runs):
            if all(run[2] >= k[3] or k[2] >= run[3] for k in taken):
                taken.append(run)
        expected |= {(i, name, max(k[4] for k in taken if k[1] == name)) for name in {k[1] for k in taken}}
    found = {(r.doc_id, r.license, r.best_dice) for r in licenses.scan(table(spark, texts)).collect()}
    assert found == expected
    assert alike <= {i for i, _, _ in found}
    assert len(texts) // 4 < len(found) < len(texts)


def test_toxicity_finds_misspelt_words(spark):
    # Insults and labels are made up for the test.
    toxic = [f"you {w} number{i} today" for i in range(30) for w in ("idiot", "stupid", "moron")]
    clean = [f"we {w} number{i} today" for i in range(30) for w in ("thank", "visit", "greet")]
    docs = table(spark, toxic + clean)
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(180)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = toxicity.score(table(spark, ["he is an idiott", "we thank them", None, ""]), model).collect()
    assert rows[0].score > 0.5 > rows[1].score
    assert rows[2].score == rows[3].score
    empty = toxicity.fit(docs, labels.limit(0))
    assert all(0 < r.score < 1 for r in toxicity.score(docs, empty).collect())


def test_toxicity_is_sure_of_one_insult_in_a_long_text():
    # Words, insults and labels are made up for the test.
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("ran", "sol", "tik", "vem", "pur")])
    toxic = np.arange(2200) % 10 == 0
    texts = pa.array([" ".join([*rng.choice(words, 40), *(["idiot"] if bad else [])]) for bad in toxic])
    scores = toxicity.train(texts[:2000], toxic[:2000].astype(float), np.ones(2000)).scores(texts[2000:])
    assert scores[toxic[2000:]].min() > 0.8
    assert scores[~toxic[2000:]].max() < 0.2


def test_likelihood_counts_and_prefers_seen_text(spark, odd_texts, tokenizers_dir):
    texts = [*odd_texts, "the cat sat on the mat", "qzx vkj wpq"]
    docs = table(spark, texts).selectExpr("doc_id", "text", f"doc_id != {len(texts) - 1} AS train")
    rows = {r.doc_id: r for r in likelihood.score(
        docs, f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/byte_bpe_50k.tiktoken").collect()}
    assert len(rows) == len(texts)
    assert rows[0].n_tokens == rows[1].n_tokens == 1
    seen, unseen = rows[len(texts) - 2], rows[len(texts) - 1]
    assert seen.n_known == 7 and unseen.n_known == 1
    assert seen.score / 7 > unseen.score / 4


def test_likelihood_sums_over_pieces_of_any_length(spark, tokenizers_dir):
    ranks = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    weights = Counter()
    with open(ranks, "rb") as f:
        for piece, rank in map(bytes.split, f):
            weights[base64.b64decode(piece).removeprefix(b" ")] += 1 / (int(rank) + 1)
    del weights[b""]
    longest = max((p for p in weights if not p.isspace()), key=len)
    words = [longest, b"x" + longest, b"the", b"internationalisation"]
    none = spark.createDataFrame([], "word binary, count long")
    pieces = likelihood.learn_pieces(none, f"{tokenizers_dir}/byte_bpe_50k.json", ranks)
    found = pieces.words(pa.array(words, pa.binary())) - pieces.stop
    scale = math.exp(pieces.words(pa.array([b"a"], pa.binary()))[0] - pieces.stop) / weights[b"a"]
    for word, own in zip(words, found, strict=True):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[k] * weights[word[k:end]] * scale for k in range(end)))
        assert len(longest) > 16 and math.isclose(own, math.log(sums[-1]), rel_tol=1e-9)


def test_empty_tables(spark, tokenizers_dir):
    none = table(spark, ["x"]).limit(0)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    for result in (bpe.encode(none, path), packing.pack_documents(none, path), licenses.scan(none),
                   repeats.remove_repeats(none), near_text.near_duplicates(none)):
        assert result.count() == 0
