"""Every training-data operator against brute force or a round trip, on small invented rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from beanstack.llm import (embedding_dedup, mixing, near_dedup, packing, personal_data, quality, repeats,
                           toxicity, training_order, url_filter)
from beanstack.llm.gru import AttentiveGru
from beanstack.llm.tokens import tokenizer_path


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, range int"


def _documents() -> list[tuple]:
    """Invented prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(20)
    texts = [prose(rng.randint(30, 120)) for _ in range(40)]
    texts += [texts[0], texts[0].upper(), texts[1] + " more", "x " + texts[1], prose(15) + " " + passage, passage + "\n" + prose(9)]
    texts += [None, "", "  \n ", "ab", "ab cd", "é" * 80, "é" * 90, "a" * 300, "a b " * 100, prose(6000)]
    return [(i, t, "en" if i % 3 else None, ["s1", "s2", None][i % 3], 1, 5, "k", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words=3, percent=85).collect()}
    assert {i: (len(sets[i]), label[i], label[i] == i) for i in sets} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()}


def test_repeats_match_all_strings(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {b for k, s in enumerate(strings) if s in seen for b in range(k, k + 50)}
        seen.update(strings)
        want[i] = (len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone))
    got = repeats.without_repeats(docs).collect()
    assert want == {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got}


def test_pieces_hold_every_token_once(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = packing.packed_sequences(docs).collect()
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for i, t, *_ in rows}
    for i, own in ids.items():
        parts = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in parts) == own
        assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) and p.doc_tokens == len(own) // 4 for p in parts)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 4096 or at & (at - 1) == 0


def test_training_order_round_trip(spark, docs, rows, tmp_path):
    path = str(tmp_path / "shards")
    training_order.write_training_order(docs, path)
    got = training_order.read_training_order(spark, path).orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(len(got)))
    assert {d for r in got for d in r.doc_ids} == {r[0] for r in rows}
    tokens = sum(r.length for r in packing.packed_sequences(docs, with_ids=False).collect())
    assert sum(r.n_tokens for r in got) == tokens
    part = training_order.read_training_order(spark, path, 2, 4).collect()
    assert sorted((r.slot, bytes(r.ids)) for r in part) == [(r.slot, bytes(r.ids)) for r in got[2:4]]


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_slots_are_a_permutation(count):
    assert sorted(training_order.permuted(np.arange(count), count, 5)) == list(range(count))


def test_fixed_patterns_match_plain_regexes():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"}
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-2 _", k=25))
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text)
                    if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [s[:2] for s in personal_data.fixed_spans(text) if s[2] == kind] == want


def test_personal_data_is_found_and_replaced(spark):
    # Invented data: reserved example domains, test card numbers and fictional phone numbers.
    text = 'ask jo.k@mail.example.org or (555) 010-4477 now, card 4111 1111 1111 1111, in 1998 key = "9a8b7c6d5e4f3a2b1c0d9e8f"'
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert personal_data.redacted(frame).orderBy("doc_id").first().text == (
        'ask <email> or <phone> now, card <card>, in 1998 key = "<secret>"')


def test_personal_data_uses_the_words_around(spark):
    # Invented addresses at reserved domains, and fictional phone numbers.
    texts = ["please write to ana.berg(at)example.org before noon", "or ask jon.dahl[at]example.net instead",
             "please call 5550106613 today", "the order 5550106613 was shipped", "look (at) this"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in personal_data.redacted(frame).orderBy("doc_id").collect()] == [
        "please write to <email> before noon", "or ask <email> instead", "please call <phone> today", *texts[3:]]


def test_secrets_are_found_at_the_end_of_long_words(spark):
    # An invented token in packed JSON and in the address of a page.
    token = "9a8b7c6d5e4f3a2b1c0d9e8f"
    texts = ['{"name":"somebody","place":"somewhere","kind":"ordinary","state":"open","token":"%s"}',
             "https://www.example.org/some/long/path/to/a/page/of/no/interest/at/all?lang=en&token=%s"]
    frame = spark.createDataFrame([(i, t % token) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in personal_data.redacted(frame).orderBy("doc_id").collect()] == [t % "<secret>" for t in texts]


def test_mix_follows_weights_and_limits(docs):
    got = mixing.mixed(docs.where("doc_id < 40")).select("row.*", "*").collect()
    for source, own in [(s, [r for r in got if r.source == s]) for s in ("s1", "s2", None)]:
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
        assert all(r.copies <= 3 for r in own)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))


@pytest.mark.parametrize("words", [20, 300])
def test_mix_prefers_documents_and_keeps_targets(spark, words):
    """Made-up documents of four sources; every third is eight times as welcome as the others.

    With 20 words a document the first source is so small that its target is three times its size.
    """
    rows = [(i, " ".join(["w"] * (words if s == "a" else 200)), s, 8.0 if i % 3 == 0 else 1.0)
            for i, s in enumerate("abcd" * 300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double")
    got = mixing.mixed(table, preference_column="liking").select("row.*", "*").collect()
    for source in "abcd":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= own[0].size
        mean = {v: np.mean([r.copies for r in own if r.liking == v]) for v in (1.0, 8.0)}
        if own[0].target == 3 * own[0].source_size:
            assert mean == {1.0: 3, 8.0: 3}
        else:
            assert mean[8.0] == pytest.approx(min(3, 8 * mean[1.0]), rel=0.35) and mean[8.0] > 1.5 * mean[1.0]


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {p for k, w in enumerate(windows) if times[w] > 1 for p in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert all(got[i].kept for i in range(40))


def test_quality_rejects_the_bad_fifth_of_a_source(spark):
    # Invented texts; a fifth of each source but the last is made bad in one way.
    rng = random.Random(6)
    word = lambda n=5: "".join(rng.choices("abcdefghij", k=n))
    prose = lambda: " ".join(word() for _ in range(40))
    bad = {"marks": lambda: " ".join(word() + "#" * rng.randint(1, 5) for _ in range(40)),
           "menus": lambda: "\n".join(f"home page\n{word()} {word()}" for _ in range(10)),
           "codes": lambda: " ".join(word(rng.randint(40, 90)) for _ in range(40))}
    rows = [(source, k % 5 > 0, prose() if k % 5 else make()) for source, make in bad.items() for k in range(250)]
    rows += [("tables", True, " ".join(word() + "|" * rng.randint(0, 2) for _ in range(40))) for _ in range(250)]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, _, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judged(docs).collect()}
    assert got == {i: (False, good) for i, (_, good, _) in enumerate(rows)}


def test_url_rules_and_hosts(spark):
    urls = ["http://Www.Example.com/en/1?x", "https://a.example.com/en/2", "http://b.com/", "http://x.net/es/1#a", "nothing", None,
            "http://x.net/en/1"]
    pages = spark.createDataFrame([(i, u, '<a href="//x.net/q">') for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judged_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"),
        ("b.com", "/", "com/"), ("x.net", "/es/1", "net/es/"), ("", "", None), ("", "", None)]
    assert [got[i].verdict for i in range(6)] == ["allow", "block", "allow", "block", "allow", "allow"]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = [*base, *(base[:20] + rng.normal(scale=0.05, size=(20, 16))), base[3], -0.0 * base[0], base[5] * 2]
    odd = [None, [], [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0]]
    table = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]
    unit = np.array([r / (np.linalg.norm(r) or 1) for r in rows])
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(table))] == [*close.sum(axis=1), *[0] * len(odd)]


def test_vector_groups_follow_chains_in_any_order(spark):
    """Only neighbours on an arc are linked; the ids run so that middle vectors are the largest."""
    angles = {}
    for k, order in enumerate([(0, 2, 1), (0, 4, 2, 5, 1, 3), (3, 5, 0, 4, 1)]):
        angles |= {10 * k + i: (k, 17 * place) for place, i in enumerate(order)}
    def vector(k, angle):
        out = np.zeros(6)
        out[2 * k:2 * k + 2] = np.cos(np.radians(angle)), np.sin(np.radians(angle))
        return out.tolist()
    got = embedding_dedup.similar_vectors(spark.createDataFrame(
        [(i, vector(*at)) for i, at in angles.items()], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.component_id, r.kept) for r in got} == {i: (i // 10 * 10, i % 10 == 0) for i in angles}


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(5)
    rows = [v for size, count in ((16, 9), (8, 4), (3, 2), (2, 1)) for v in rng.normal(size=(count, size))]
    table = [(i, v.tolist()) for i, v in enumerate([*rows, *rows[9:15], 3 * rows[9]])]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id >= 9} == {
        9: (2, 9), 10: (1, 10), 11: (1, 11), 12: (1, 12), 13: (1, 13), 14: (1, 14), 15: (0, 15),
        16: (2, 9), 17: (1, 10), 18: (1, 11), 19: (1, 12), 20: (1, 13), 21: (1, 14), 22: (2, 9)}


def test_toxicity_on_held_out_texts():
    # Invented words; "zorg" and "blarf" play the insults.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    def text(bad):
        own = rng.choices(words, k=rng.randint(20, 150))
        if bad:
            own[rng.randrange(len(own))] = rng.choice(["zorg", "Blarf,"])
        return " ".join(own)
    labels = [k % 4 == 0 for k in range(800)]
    texts = [text(bad) for bad in labels]
    model = toxicity.ToxicityModel(texts[:600], labels[:600])
    found = model.scores(pa.array(texts[600:])) >= 0.5
    assert np.mean(found == np.array(labels[600:])) > 0.95


def test_toxicity_of_two_words_that_are_harmless_apart():
    # Invented words; "zorg" and "blarf" stand in every text, and only side by side they insult.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    def text(bad):
        own = rng.choices(words, k=rng.randint(20, 60))
        first = rng.randrange(1, len(own) - 12)
        own[first], own[first + (1 if bad else 9)] = "zorg", "blarf"
        return " ".join(own)
    labels = [k % 2 == 0 for k in range(2400)]
    texts = [text(bad) for bad in labels]
    model = toxicity.ToxicityModel(texts[:2000], labels[:2000])
    found = model.scores(pa.array(texts[2000:])) >= 0.5
    assert np.mean(found == np.array(labels[2000:])) > 0.95


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    net = AttentiveGru(2, 10, width=3, hidden=3)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x, mask = rng.normal(size=(4, 6, 5)), np.arange(6) < np.array([[6], [3], [1], [5]])
    label = np.array([1.0, 0, 1, 0])
    loss = lambda: np.mean(np.logaddexp(0, net.logits(x, mask)) - label * net.logits(x, mask))
    found = net.gradients(x, mask.astype(float), label)
    for name, values in [*net.p.items(), ("inputs", x)]:
        for _ in range(5):
            at, sides = tuple(rng.integers(0, n) for n in values.shape), []
            for step in (1e-2, -2e-2):
                values[at] += step
                sides.append(loss())
            values[at] += 1e-2
            assert found[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-2, abs=1e-4), name


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.without_near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert packing.packed_sequences(none).count() == 0
    assert mixing.mixture(none).count() == 0
    assert quality.judged(none).count() == 0
    assert personal_data.redacted(none).count() == 0
    model = toxicity.trained_model(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.scored(none, model).count() == 0
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert url_filter.judged_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_passage_in_most_documents_stays_in_the_first_only(spark):
    """Made-up texts: each holds one of two nearly equal notices, alone or between its own words."""
    rng = random.Random(9)
    words = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    notice = words(400)
    texts = [words(rng.choice([0, 30, 90])) + (notice if k % 3 else notice.replace("a", "A", 3)) + words(k % 80)
             for k in range(500)] + [words(80)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {b for k, s in enumerate(strings) if s in seen for b in range(k, k + 50)}
        seen.update(strings)
        want[i] = "".join(c for b, c in enumerate(text) if b not in gone)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: bytes(r.kept).decode() for r in repeats.without_repeats(table).collect()} == want


def test_links_decide_about_hosts_without_a_rule(spark):
    """Made-up hosts: some link to a blocked site, some are linked from an allowed one, some both."""
    bad, good = "http://net/fr/1", "http://www.example.com/en/1"
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    sites = [(bad, ""), (bad, ""), (good, link("friend.org", "mixed.org")), ("http://friend.org/", link("second.org")),
             ("http://farm.org/", link("net")), ("http://behind.org/", link("farm.org", "farm.org")),
             ("http://mixed.org/", link("net", "friend.org", "second.org", "alone.org")), ("http://alone.org/", ""),
             ("http://second.org/", "")]
    pages = spark.createDataFrame([(i, *s) for i, s in enumerate(sites)], "page_id long, url string, html string")
    judged = {r.host: r.verdict for r in url_filter.judged_urls(pages).collect() if r.rule is None}
    assert {h: v for h, v in judged.items() if h != "mixed.org"} == {
        "friend.org": "allow", "farm.org": "block", "behind.org": "block", "alone.org": "allow", "second.org": "allow"}

    hosts = sorted({url.split("/")[2] for url, _ in sites} | {"example.com"})
    links = np.zeros((len(hosts), len(hosts)))
    for url, html in sites:
        for to in re.findall("https://([^/]+)", html):
            links[hosts.index(url.split("/")[2]), hosts.index(to)] += 1
    for host in hosts:  # an edge each way between a host and its parent domain
        parent = host.split(".", 1)[-1]
        if host.count(".") > 1 and parent in hosts:
            links[hosts.index(host), hosts.index(parent)] += 1
            links[hosts.index(parent), hosts.index(host)] += 1
    def walk(edges, seeds):
        flow = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        rank = seeds
        for _ in range(url_filter.STEPS):
            rank = url_filter.DAMPING * rank @ flow + (1 - url_filter.DAMPING) * seeds
        return rank
    seeds = [np.array([sum(u.split("/")[2] == h for u, _ in sites if u == seed) for h in hosts], float) for seed in (good, bad)]
    want = dict(zip(hosts, zip(walk(links, seeds[0]), walk(links.T, seeds[1]))))
    table = pages.select(url_filter.url_host(pages.url).alias("host"), "html", url_filter.matching_rule(
        url_filter.url_host(pages.url), url_filter.url_path(pages.url))["verdict"].alias("verdict"))
    got = {r.host: (r.trust, r.distrust) for r in url_filter.host_trust(table).collect()}
    for host in hosts:
        assert got.get(host, (0, 0)) == pytest.approx(want[host])
    assert judged["mixed.org"] == ("block" if want["mixed.org"][1] >= want["mixed.org"][0] else "allow")


def test_redaction_takes_large_batches_in_small_parts(spark, monkeypatch):
    work, docs = [], spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: work.append(function))
    personal_data.redacted(docs)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": [None, *["plain words " * 10_000] * 39]})
    parts = list(work[0](iter([batch])))
    assert len(parts) > 1 and max(part.nbytes for part in parts) < 2_000_000
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
