"""Vector search and links against brute force, and archives by a round trip."""

from __future__ import annotations

import numpy as np

from genmix.llm import near_vectors, top_k, warc
from genmix.session import run_dir


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 20)
    monkeypatch.setattr(top_k, "MERGED_TILES", 2)
    data = np.random.default_rng(0).integers(-3, 4, (150, 4))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = top_k.search(vectors.where("vec_id % 50 = 0"), vectors, k=7).collect()
    for query in (0, 50, 100):
        best = sorted((-int(data[query] @ data[i]), i) for i in range(150) if i != query)[:7]
        own = sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == query)
        assert own == [(k + 1, *b) for k, b in enumerate(best)]
    assert {r.query_id for r in found} == {0, 50, 100}


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 25)
    random = np.random.default_rng(1)
    base = random.normal(size=(60, 32))
    data = np.concatenate([base, base + random.normal(size=base.shape) * 0.15, base[:5], base[:1]])
    labels = [i % 3 for i in range(60)] * 2 + [i % 3 for i in range(5)] + [0]
    rows = [(i, [float(x) for x in v], labels[i]) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("inf")] * 32, 1), (903, rows[0][1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors.near_duplicates(vectors).collect()}
    assert len(found) == len(rows) + len(odd)
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    own = np.array([found[i].n_links for i in range(len(rows))])
    assert (own <= linked.sum(1)).all()
    assert own.sum() >= 0.9 * linked.sum() > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))


def test_vector_links_within_a_group_of_a_third_of_the_rows(spark):
    random = np.random.default_rng(2)
    centre = random.normal(size=64)
    data = np.concatenate([random.normal(size=(600, 64)), centre + random.normal(size=(300, 64)) * 0.15])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93).sum(1) - 1
    own = {r.vec_id: r.n_links for r in near_vectors.near_duplicates(vectors).collect()}
    assert all(own[i] <= linked[i] for i in own)
    assert sum(own.values()) >= 0.9 * linked.sum() > 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example", "<p>é</p>"), (2, None, None), (3, "http://b.example", "<p>é</p>"),
             (4, "http://c.example\r\nX: 1", "x" * 100_000), (5, "http://d.example", "")]
    folder = run_dir(spark, "archives-test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(table).coalesce(1), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: 3, 2: 5, 3: None, 4: None, 5: None}
    assert found[3].payload == "<p>é</p>" and found[1].payload is None
    assert found[1].payload_bytes == 9 and found[4].payload == "x" * 100_000
    assert found[1].payload_digest == warc.payload_digest("<p>é</p>".encode())
