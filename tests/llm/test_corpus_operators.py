"""Operators of corpus preparation against plain Python on small rows made up for the tests."""

from __future__ import annotations

import io
import json
import os
import random
import time
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import (
    mixing,
    nearest,
    packing,
    personal_data,
    sharding,
    simhash_dedup,
    token_files,
    toxicity,
    url_rules,
    vector_dedup,
)

# Made-up documents: null, empty, repeated and long texts, and columns that clash with those the operators add.
WORDS = "river stone lamp quiet garden copper window seven paper north".split()
DOCS_SCHEMA = "doc_id long, text string, source string, shard string, spans string, copy int, kept string, ids string"


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def _rows() -> list[tuple]:
    texts = [None, "", " \n\t", "one", _text(1, 40), _text(1, 40), _text(2, 9000), *(_text(i, 5 + 13 * i) for i in range(3, 30))]
    rows = [(i, text, "abc"[i % 3] if i % 5 else None, "x", "x", 9, "x", "x") for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "no id", "a", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS_SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("shop.com", "/a", "block"), ("www.shop.com", "/a", "allow"),
                                   ("net", "", "block"), ("or", "g", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://WWW.Shop.com/abc?x", "https://shop.com/a", "https://x.shop.com/b#/a", "http://myshop.com/a", "http://a.net",
            "http://com", "no url", None, "http://a.org/" + "p" * 50_000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "clash")], "id int, url string, rule string")
    got = sorted((r.id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, default="allow").collect())
    want = ["www.shop.com/a", "shop.com/a", "com/", "com/", "net", None, None, None, None]
    assert [g[:2] for g in got] == [(0, want[0]), *enumerate(want)]
    assert {g[0] for g in got if g[2] == "block"} == {1, 4}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_shards_are_contiguous_balanced_and_gapless(docs, no_docs):
    rows = sharding.shard_by_bytes(docs, shards=5).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    in_order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.shard for r in in_order] == sorted(r.shard for r in rows)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert all(abs(sum(r.size for r in rows if r.shard == s) - total / 5) <= largest for s in range(5))
    assert sharding.shard_by_bytes(no_docs, shards=5).count() == 0


def test_vector_groups_and_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    crowd = draw.standard_normal(24) + 0.05 * draw.standard_normal((60, 24))
    rows = np.vstack([draw.standard_normal((150, 24)), crowd, crowd[:5], 3 * crowd[:1]]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [1.0, 2.0], [2.0, 4.0]]
    data = [(i, v.tolist(), 1) for i, v in enumerate(rows)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.group_near_vectors(vectors, missed=1e-6).collect()}
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    links, first = near.sum(axis=1) - 1, near.argmax(axis=1)
    assert {i: got[i] for i in range(len(rows))} == {i: (links[i], first[i], first[i] == i) for i in range(len(rows))}
    assert [got[1000 + i][0] for i in range(7)] == [0, 0, 0, 0, 0, 1, 1] and got[1006][1] == 1005
    assert vector_dedup.group_near_vectors(vectors.limit(0)).count() == 0


def _crowded_vectors(draw: np.random.Generator) -> np.ndarray:
    """A region of pairwise cosine near 0.8 with 400 isolated pairs at about 0.953, and vectors all around."""
    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    centre = unit(draw.standard_normal((1, 96)))
    region = unit(centre * 0.8 ** 0.5 + 0.2 ** 0.5 * unit(draw.standard_normal((5000, 96))))
    partners = unit(region[:400] + 0.318 * unit(draw.standard_normal((400, 96))))
    return np.vstack([region, partners, draw.standard_normal((2000, 96))])


@pytest.mark.parametrize(("window", "missed"), [(None, 1e-3), (512, 1e-4)])
def test_pairs_in_a_crowded_region_are_found(spark, monkeypatch, window, missed):
    if window:
        monkeypatch.setattr(vector_dedup, "WINDOW", window)
    rows = _crowded_vectors(np.random.default_rng(6))
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 500
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.group_near_vectors(vectors, missed=missed).select("vec_id", "n_links").collect()}
    assert [i for i, n in enumerate(links) if got[i] != n] == []


def test_passes_keep_their_stated_chance():
    """Cuts fitted to a sample, applied to all vectors: pairs meet as often as the vectors' own chances say."""
    rows = _crowded_vectors(np.random.default_rng(7))
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    met, stated = [], []
    for number in range(60):
        cuts: list[np.ndarray] = []
        vector_dedup._divide(units[::3], number, 4, 0.95, 0, cuts)
        run, chance = vector_dedup._divide(units, number, 4, 0.95, 0, cuts)
        assert np.bincount(run).max() < 2 * len(run) / 16
        met.append((run[:400] == run[5000:5400]).mean())
        stated.append(chance[:400].mean())
    assert np.mean(stated) - 0.01 < np.mean(met) < np.mean(stated) + 0.05


def test_neighbours_across_segments_meet(spark, monkeypatch):
    """One order along a single direction: neighbours are compared whatever segment or partition they are in."""
    monkeypatch.setattr(vector_dedup, "SEGMENT", 64)
    monkeypatch.setattr(vector_dedup, "WINDOW", 64)
    monkeypatch.setattr(vector_dedup, "_plan", lambda *_: [[]])
    angle = np.linspace(0, 3, 900)
    vectors = spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angle)],
                                    "vec_id long, embedding array<double>")
    got = vector_dedup.group_near_vectors(vectors, threshold=0.99999).collect()
    near = np.cos(angle[:, None] - angle[None, :]) >= 0.99999
    assert {r.component_id for r in got} == {0} and all(r.n_links == near[r.vec_id].sum() - 1 for r in got)


def test_links_of_a_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    draw = np.random.default_rng(5)
    rows = draw.standard_normal(16) + 0.02 * draw.standard_normal((90, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in vector_dedup.group_near_vectors(vectors).collect()} == {(89, 0)}


def test_packing_places_every_token_once(docs, no_docs, vocabulary):
    rows = packing.pack_sequences(docs, vocabulary, capacity=64, words_apart=True).collect()
    plain = packing.encoder(vocabulary, 1, False)
    pieces: dict[tuple, bytes] = {}
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.doc_id, r.start // 64] = pieces.get((r.doc_id, r.start // 64), b"") + bytes(r.ids)
    for doc_id, text, *_ in _rows()[:-2]:
        ids = plain.encode([text])[0] * (2 if doc_id == 4 else 1)
        assert sum(r.length for r in rows if r.doc_id == doc_id) == len(ids) // 4
        if doc_id != 4:
            assert b"".join(pieces[doc_id, i] for i in range(-(-len(ids) // 256))) == ids
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packing.pack_sequences(no_docs, vocabulary, words_apart=True).count() == 0


def test_exchanges_empty_bins_that_best_fit_leaves():
    sizes = np.array([6, 5, 5, 4, 4, 3, 3] * 20)
    before, after = packing._best_fit(sizes, 15), packing.pack(sizes, 15)
    assert len(set(after)) <= len(set(before)) and np.bincount(after, weights=sizes).max() <= 15
    assert len(set(after)) == 40  # 600 tokens, all bins full


def test_search_ends_only_when_no_exchange_is_left():
    sizes = np.random.default_rng(1).integers(900, 2100, 900)
    bins = packing.pack(sizes, 4096)
    free = 4096 - np.bincount(bins, weights=sizes).astype(int)
    assert free.min() >= 0 and len(set(bins)) > -(-sizes.sum() // 4096)
    for donor in set(bins):
        own = sizes[bins == donor]
        fuller = (free <= free[donor]) & (free < 4096) & (np.arange(len(free)) != donor)
        for given in [*own, *(a + b for a, b in combinations(own, 2))]:
            assert not (fuller & (free >= given)).any()
            assert not (fuller[bins] & (sizes < given) & (free[bins] + sizes >= given)).any()


def test_words_encoded_apart_equal_the_whole_text(vocabulary):
    # Made-up text with combining marks, special tokens, rare white space and digits.
    texts = ["STONE, stone. Stone?! rock's. a.b 7. (x)", "It's 42,000 o'clock!  été ́x <|endoftext|> a b\x0bc İstanbul ΣΑΣ", "", None, "x" * 3000, "\n\na\tb\r\n"]
    assert packing.encoder(vocabulary, 1, True).encode(texts) == packing.encoder(vocabulary, 1, False).encode(texts)


def _found(spark, *texts: str) -> list[list[str]]:
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    return [[f"{s.kind}:{r.text[s.begin:s.end]}" for s in r.spans] for r in rows]


def test_personal_data_in_strict_and_common_notations(spark):
    # Made-up addresses and numbers; 4111111111111111 is a well-known test card.
    got = _found(spark, "😀 write a.b@mail.example.com@x.org, 10.0.0.256 or 10.0.0.25.1.2.3.4", "+44 (20) 7946-0958",
                 "4111 1111 1111 1111 and 4111111111111112", "call +1 (269) 555-3296 4111111111111111 now", None, "", "é@" * 3)
    assert got[0] == ["email:a.b@mail.example.com", "ip:10.0.0.25", "ip:1.2.3.4"]
    assert got[1] == ["phone:+44 (20) 7946-0958"] and "card:4111 1111 1111 1111" in got[2]
    assert {"card:4111111111111111", "phone:+1 (269) 555-3296"} <= set(got[3])
    assert got[4:] == [[], [], []]


def test_time_for_personal_data_grows_with_the_text(spark):
    """One text with thousands of made-up addresses and numbers: every span at its place, without quadratic time."""
    def seconds(count: int) -> float:
        text = " ".join(f"é{i} u{i}@ex.org (555) 010-{i % 10_000:04d}" for i in range(count))
        docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
        start = time.perf_counter()
        spans = personal_data.find_personal_data(docs).first().spans
        took = time.perf_counter() - start
        emails = [text[s.begin:s.end] for s in spans if s.kind == "email"]
        phones = [text[s.begin:s.end] for s in spans if s.kind == "phone"]
        assert emails == [f"u{i}@ex.org" for i in range(count)]
        assert phones in ([], [f"(555) 010-{i % 10_000:04d}" for i in range(count)])
        return took

    seconds(10)
    assert seconds(16_000) < 3 * seconds(8_000) + 2


def test_redaction_keeps_the_rest(spark, docs, no_docs):
    mail = spark.createDataFrame([(1, "ö a@b.co, c@d.org!")], "doc_id long, text string")
    assert personal_data.redact(personal_data.find_personal_data(mail)).first().text == "ö <EMAIL>, <EMAIL>!"
    clean = personal_data.redact(personal_data.find_personal_data(docs))
    assert sorted(map(str, clean.select("text").collect())) == sorted(map(str, docs.select("text").collect()))
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_toxicity_chain_on_held_out_texts(spark, no_docs):
    # Made-up texts: two invented insults mark the toxic ones.
    def row(i: int) -> tuple:
        toxic = i % 6 == 0
        return i, f"{_text(i, 30)} {'blargh' if toxic and i % 4 else 'snerk' if toxic else ''}. {_text(i + 7, 9)}", i % 2, int(toxic)

    data = spark.createDataFrame([row(i) for i in range(1200)], "doc_id long, text string, quality int, toxic int")
    labels = data.where("doc_id < 800").select("doc_id", "quality", "toxic")
    chain = toxicity.fit_toxicity_chain(data.select("doc_id", "text"), labels, ["quality", "toxic"])
    new = chain.score(data.where("doc_id >= 800")).collect()
    assert sum(r.rejected == bool(r.toxic) for r in new) / len(new) > 0.98
    assert chain.score(no_docs).count() == 0
    untrained = toxicity.fit_toxicity_chain(no_docs, labels, ["quality", "toxic"])
    scored = untrained.score(data)
    assert scored.where("NOT rejected AND p_toxic BETWEEN 0 AND 1").count() == data.count()
    one = toxicity.fit_toxicity_chain(data.limit(1), data.limit(1), ["quality", "toxic"])
    assert one.score(data).where("rejected IS NULL OR isnan(p_toxic)").count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(nearest, "STEP", 40)
    rows = np.random.default_rng(6).standard_normal((400, 12)).astype(np.float32)
    rows[50:60] = rows[40]
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(900, None), (901, [0.0] * 12), (902, [None] * 12)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, k=7).collect()
    for query in range(0, 400, 20):
        scores = rows.astype(float) @ rows[query].astype(float)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(400), -scores))[:7]
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in found] == want.tolist() and np.allclose([r.score for r in found], scores[want])
    assert nearest.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest.nearest_vectors(vectors.where("vec_id = 0"), vectors.where("vec_id < 4"), k=7).count() == 3


def test_many_equal_vectors_stay_within_memory():
    """All candidates tie: the smallest ids win, and products are computed in bounded parts."""
    rows, ids = np.ones((6000, 64)), np.arange(6000)
    tracemalloc.start()
    best = nearest.nearest_in_block(ids[:2000], rows[:2000], ids, rows, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert best[0] == [(-64.0, i) for i in range(1, 6)] and best[1999] == [(-64.0, i) for i in range(5)]
    assert peak < 400e6


def test_hamming_search_finds_every_group():
    draw = np.random.default_rng(7)
    prints = draw.integers(0, 2**64, 6000, dtype=np.uint64)
    near = prints[:900] ^ (np.uint64(1) << draw.integers(0, 64, 900, dtype=np.uint64)) ^ np.uint64(5)
    prints = np.unique(np.concatenate([prints, near]))
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    want = simhash_dedup.local_roots(len(prints), left, right)
    assert np.array_equal(simhash_dedup.local_roots(len(prints), *simhash_dedup.close_pairs(prints, 3)), want)
    row, shard = simhash_dedup.TreeTop(prints[:500], 4, 3).shards(prints)
    members = [set(shard[row == i]) for i in range(len(prints))]
    assert all(members[i] & members[j] for i, j in zip(left, right))


def test_one_document_of_each_group_stays(docs, no_docs):
    rows = simhash_dedup.group_near_duplicates(docs).collect()
    assert len(rows) == docs.count() and [r.fingerprint for r in rows if r.doc_id in (0, 1, 2)] == [0, 0, 0]
    for component in {r.component_id for r in rows}:
        group = [r for r in rows if r.component_id == component]
        assert sum(r.kept for r in group) == 1 and component == min((r.doc_id for r in group if r.doc_id is not None), default=None)
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert simhash_dedup.group_near_duplicates(no_docs).count() == 0


def test_token_files_round_trip_and_random_access(spark, docs, no_docs, vocabulary, tmp_path):
    files = token_files.write_token_files(docs, f"{tmp_path}/ids", vocabulary, words_apart=True)
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids", files).orderBy("start").collect()
    encode = packing.encoder(vocabulary, 1, False).encode
    expected = sorted(((r[0] is not None, r[0] or 0, r[0], encode([r[1]])[0]) for r in _rows()), key=lambda r: r[:2])
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == [r[2:] for r in expected]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows[:-1])]).tolist()
    empty = token_files.write_token_files(no_docs, f"{tmp_path}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{tmp_path}/none", empty).count() == 0


def test_reader_finds_one_document_and_notices_damage():
    out = io.BytesIO()
    token_files.write_frames(out, [(3, b"abcd" * 50), (7, b""), (7, b"wxyz")])
    content = token_files.TokenFile(out)
    assert list(content.find(7)) == [b"", b"wxyz"] and list(content.find(3)) == [b"abcd" * 50] and not list(content.find(5))
    damaged = bytearray(out.getvalue())
    damaged[int(content.starts[2]) + 8] ^= 1  # deliberately corrupted for the test
    with pytest.raises(Exception):
        token_files.TokenFile(io.BytesIO(bytes(damaged))).read(2)


def test_mix_reaches_the_weights(spark, docs, no_docs):
    rows = [(i, "x" * 100, "big" if i % 10 else None) for i in range(20_000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(corpus, weights).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts[None] / 15_000 - 1) < 0.03 and abs(counts["big"] / 5_000 - 1) < 0.05
    copies = mixed.where("source IS NULL").groupBy("doc_id").count().agg(F.variance("count"), F.count("*")).first()
    assert copies[1] > 1990  # a mean of 7.5 leaves out one document in two thousand
    assert 6.5 < copies[0] < 8.5
    assert json.dumps(sorted(map(str, mixed.limit(0).collect()))) == "[]"
    assert mixing.mix_sources(docs, mixing.tempered_weights(docs)).columns == [*[c for c in docs.columns if c != "copy"], "copy"]
    assert mixing.mix_sources(no_docs, mixing.tempered_weights(no_docs)).count() == 0


def test_crc_of_ids_is_that_of_their_bytes(spark, vocabulary):
    ids = packing.encoder(vocabulary, 1, True).encode(["river stone"])[0]
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)
