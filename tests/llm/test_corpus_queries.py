"""Whole-table corpus jobs against plain Python, over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
import xxhash

from ordertide.llm import alignment, queries
from ordertide.llm.alignment import TokenizerPair

SPLIT = r"[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, special strings, marks, capitals, personal data, long and repeated ones."""
    draw = random.Random(3)
    words = "river stone Lamp quiet, garden copper window. seven PAPER north the the of".split()
    odd = [None, "", " \n\t ", "<|endoftext|> a <s> </s> <unk>", "a▁b", "  two  spaces ", "é İ 日本語 😀", "a" * 3000, "=-" * 3000, "\x0bx\x0c",
           "write a.b@mail.example.com@x.org, 10.0.0.256, 1.2.3.4.5.6.7.8 or +44 (20) 7946-0958 😀 4111 1111 1111 1111",
           "#tag & 50% | *", "ONE TWO", "x"]
    plain = [" ".join(draw.choices(words, k=draw.choice([3, 49, 50, 51, 80, 300]))) for _ in range(60)]
    return [*odd, *plain, *plain[:9], plain[3], "one " * 4000]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(7 * i, t, "xx", (None, "web", "", "books")[i % 4], 0) for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{base}/documents.parquet")
    labels = [(r[0], i % 2, int(i % 5 == 0)) for i, r in enumerate(rows) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    urls = [None, "", "no scheme", "http://Example.COM/en/a", "https://www.example.com/en/?q", "http://a.b.net/es/x#y", "http://net/fr/",
            "http://example.com?x=/en/", "ftp://x://y/en/", "http://example.com/en", "http://myexample.com/en/", "http://x.org/es/"]
    spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls[3:5]])], "page_id long, url string").write.parquet(f"{base}/pages.parquet")
    return base, rows, {r[0]: r[1:] for r in labels}


def _by_id(df, key="doc_id") -> dict:
    rows = [tuple(r) for r in df.select(key, *(c for c in df.columns if c != key)).collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_pages_meet_the_longest_rule(spark, corpus):
    for page in queries.judged_pages(spark, corpus[0]).join(spark.read.parquet(f"{corpus[0]}/pages.parquet"), "page_id").collect():
        target = re.split(r"[/?#]", page.url.split("://", 1)[1])[0] if page.url and "://" in page.url else ""
        rest = page.url.split("://", 1)[1][len(target):] if target else ""
        host, path = target.lower(), re.split(r"[?#]", rest)[0]
        fitting = [(len(h + p), h + p, v) for h, p, v in queries.CRAWL_RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, page.verdict))
        assert (page.host, page.path, page.rule, page.verdict) == (host, path, rule, verdict)


def test_shards_follow_the_bytes(spark, corpus):
    base, rows, _ = corpus
    sizes = [len((r[1] or "").encode()) + 8 for r in rows]
    got, before, seen = _by_id(queries.document_shards(spark, base)), 0, Counter()
    for (doc_id, text, *_), size in zip(rows, sizes):
        shard = min(23, int((before + size // 2) / sum(sizes) * 24))
        assert got[doc_id] == (size, zlib.crc32((text or "").encode()), "bytes", shard, seen[shard], None)
        before, seen[shard] = before + size, seen[shard] + 1


def _strict_spans(text: str) -> list[str]:
    """Spans of the fixed formats, found one kind after the other with the patterns as they are stated."""
    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, sound in kinds for m in re.finditer(pattern, text) if sound(m[0])]


def test_strict_personal_data_is_complete(spark, corpus):
    got = _by_id(queries.personal_data_spans(spark, corpus[0]))
    for doc_id, text, *_ in corpus[1]:
        want = _strict_spans(text or "")
        counts = tuple(sum(s.startswith(kind) for s in want) for kind in ("email", "ip", "card", "phone"))
        assert got[doc_id][:5] == (*counts, hashlib.sha256(",".join(want).encode()).hexdigest())
        assert set(want) <= set(got[doc_id][5].split(",")) | {""}


def test_fingerprints_and_groups(spark, corpus):
    got, prints = _by_id(queries.simhash_near_duplicates(spark, corpus[0])), {}
    for doc_id, text, *_ in corpus[1]:
        words = re.findall(SPLIT, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[doc_id][0] == f"{prints[doc_id]:016x}"
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along the links until nothing changes
        after = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if after == group:
            break
        group = after
    assert {i: g[1] for i, g in got.items()} == group


def test_mix_repeats_whole_documents_only(spark, corpus):
    rows = {r[0]: r[1:] for r in corpus[1]}
    copies = defaultdict(list)
    for r in queries.mixed_corpus(spark, corpus[0]).collect():
        assert rows[r.doc_id] == tuple(r)[1:5]
        copies[r.doc_id].append(r.copy)
    assert copies and all(sorted(c) == list(range(len(c))) for c in copies.values())


def test_word_scores_equal_counts_over_the_training_texts(spark, corpus):
    def tokens(text):
        return [*re.findall(SPLIT, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    held_out = {r[0]: zlib.crc32(str(r[0]).encode()) % 10 == 0 for r in corpus[1]}
    count = Counter(t for r in corpus[1] if not held_out[r[0]] for t in tokens(r[1]))
    total = sum(count.values())
    got = _by_id(queries.scored_texts(spark, corpus[0]))
    for doc_id, text, *_ in corpus[1]:
        words = tokens(text)
        assert got[doc_id][:4] == (held_out[doc_id], len(words), sum(w in count for w in words), total)
        assert got[doc_id][4] == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words))
        assert got[doc_id][5] < 0


def test_filter_audit_equals_applying_every_order(spark, corpus):
    _, rows, labels = corpus
    first = {}
    for r in rows:
        first[r[1] or ""] = min(first.get(r[1] or "", r[0]), r[0])

    def failed(doc_id, text):
        words = re.findall(SPLIT, text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > first[text]}
        return {name for name, fails in tests.items() if fails}

    parts, want, removals = defaultdict(list), {}, Counter()
    for doc_id, text, _, source, _ in rows:
        parts[source or ""].append((failed(doc_id, text or ""), labels.get(doc_id, (0, 0))))
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                removals[part, name] += len(gone)
                want[part, order, step] = (len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                                           sum(d[1][0] for d in gone), sum(d[1][1] for d in gone))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, corpus[0]).collect()}
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_alignment_equals_linking_token_by_token(spark, corpus):
    both = TokenizerPair(queries.vocabulary("byte_bpe_50k.json"), queries.vocabulary("piece_bpe_32k.model"))
    spell = both.a.pieces.to_pylist(), both.b.pieces.to_pylist()
    found, texts_with = {}, Counter()
    for doc_id, text, *_ in corpus[1]:
        a = both.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.b.model.encode(text) if text else []
        if not text or any(b"".join(s[i] for i in ids) != f" {text}".encode() for s, ids in zip(spell, (a, b))):
            found[doc_id] = None
            continue
        groups, at, to = [([], [])], 0, 0
        while a or b:  # the side that is behind moves on; a group ends where both stand at one place
            side = at > to or not a
            token = (b if side else a).pop(0)
            groups[-1][side].append(token)
            at, to = (at, to + len(spell[1][token])) if side else (at + len(spell[0][token]), to)
            if at == to and (a or b):
                groups.append(([], []))
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        texts_with.update(links.keys())
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        found[doc_id] = (groups, links, hashlib.sha256(listed.encode()).hexdigest())
    most = defaultdict(int)
    for (x, _), n in texts_with.items():
        most[x] = max(most[x], n)
    got = _by_id(queries.aligned_tokenizers(spark, corpus[0]))
    for doc_id, result in found.items():
        want = (0, 0, 0, 0, 0, 0, "")
        if result:
            groups, links, digest = result
            want = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
                    sum(n for p, n in links.items() if texts_with[p] == most[p[0]]), sum(n * texts_with[p] for p, n in links.items()), digest)
        assert got[doc_id] == want, doc_id


def test_alignment_of_a_long_text_stays_within_memory(monkeypatch):
    draw = random.Random(5)  # made-up words, nearly all different
    text = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(300_000))
    both = TokenizerPair(queries.vocabulary("byte_bpe_50k.json"), queries.vocabulary("piece_bpe_32k.model"))
    texts = pa.array([text, "", text[:5000]])
    both.encode(texts)  # from here on the words are known
    tracemalloc.start()
    found = alignment.align_texts(texts, both)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 190e6

    short = pa.array([text[:5000], None, "=-" * 300, text[5000:6000]])
    whole = alignment.align_texts(short, both)
    assert whole["groups_sha256"][0] == found["groups_sha256"][2]
    monkeypatch.setattr(alignment, "WINDOW_TOKENS", 7)  # texts are cut within, and some groups are larger
    parts = alignment.align_texts(short, both)
    for name in whole:
        order = (lambda x: sorted(map(str, x))) if name == "pairs" else (lambda x: x)
        assert [order(x) for x in parts[name].to_pylist()] == [order(x) for x in whole[name].to_pylist()], name


@pytest.mark.parametrize("job", [queries.scored_texts, queries.filter_interactions, queries.aligned_tokenizers], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, corpus, tmp_path, job):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus[0]}/{table}.parquet").limit(0).write.parquet(os.path.join(tmp_path, f"{table}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
