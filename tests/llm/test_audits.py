"""Filter orders, chat format and source divergence against plain Python, on small invented rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from beanstack.llm import chat, divergence, filter_audit


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies in several languages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.randint(5, 40)) for _ in range(30)] + [
        " ".join(f"w{k}" for k in range(250)), "a b " * 150, "A B C " * 10, "x # y", "LOUD " * 300, "#A " * 300]
    texts += texts[:6] + texts[30:] + [None, "", "", " \n ", "9 8 7", "É é À", prose(9000)]
    return [(i, t, ["en", "de", "", None][i % 7 % 4], ["s1", "s2", None, "s3"][i % 4], "x", 1)
            for i, t in enumerate(texts)] + [(900, "alone", "nl", "s1", "x", 1), (901, "alone", "nl", "s2", "x", 1),
                                             (902, "so", "fi", "s1", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, part string, n long") \
        .repartition(4).cache()


def test_filter_orders_match_one_run_per_order(spark, docs, rows):
    rng = random.Random(1)
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for r in rows if r[0] % 3}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(5000, 1, 1)], "doc_id long, quality int, toxic int")
    seen, fails = set(), {}
    for i, text, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, bad in zip("ABCDE", (
            len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), text in seen)) if bad}
        seen.add(text)
    assert set().union(*fails.values()) == set("ABCDE")
    want, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if f in fails[i]}
                gone = left & failing
                want[part, "".join(order), step] = (
                    len(left - gone), len(gone), len(failing - left), sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), f)
                left -= gone
                shapley[part, f] += len(gone)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_orders(docs, table).collect()}
    assert got == {k: (*v[:6], shapley[k[0], v[6]]) for k, v in want.items()}


def test_filter_orders_of_repeated_ids_and_empty_tables(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(docs.where("false"), labels).count() == 0
    twice = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en")],
                                  "doc_id long, text string, lang string")
    row = filter_audit.filter_orders(twice, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.removed, row.kept, row.good_lost) == (1, 3, 0)


ODD_TEXTS = ["", "hello", "<|end|>", r"<\|end|>", r"<\\|text|>", "<|turn|>user<|text|>hi<|end|>", "a<|", "|end|>", "<",
             "<\\", "\\", "$1 \\1", "é\n\n<|text|>\n", "<|end|", "end|>", "<<|end|>>", r"<|\end|>", r"\### Assistant: </turn> ok"]


def test_conversations_read_back_exactly(spark):
    """The turns are made up, with marks of the format in all places where a text could hold them."""
    rng = random.Random(2)
    turns = []
    for conv in range(80):
        for turn in range(rng.randint(1, 6)):
            text = "".join(rng.choices(ODD_TEXTS, k=rng.randint(0, 3)))
            turns.append((conv, turn, rng.choice(["user", "assistant", "assistant", "<|text|>", "", None]), text or None))
    turns += [(100, None, "user", "last"), (100, 1, "user", "b"), (100, 1, "assistant", "a"), (100, 1, "user", "b")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, turns string")
    found = chat.formatted(table.repartition(5)).cache()
    want = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is None, t[1] or 0, t[2] or "", t[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    parsed = found.select("conv_id", "text", "pieces", chat.parsed_turns(found.text).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in parsed} == want
    for r in parsed:
        assert "".join(p.text for p in r.pieces) == r.text
        assert r.text.count("<|end|>") == r.text.count("<|turn|>") == r.text.count("<|text|>") == len(want[r.conv_id])
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in chat.read_back(found).collect():
        own = want[r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    assert chat.read_back(chat.formatted(table.where("false"))).count() == 0


def test_plain_texts_are_not_changed(spark):
    table = spark.createDataFrame([(1, 0, "user", r"C:\temp <b> |x|")], "conv_id long, turn int, role string, text string")
    assert chat.formatted(table).first().text == r"<|turn|>user<|text|>C:\temp <b> |x|<|end|>"


@pytest.mark.parametrize("block,held", [(500_000, 200_000), (7, 5)])
def test_divergence_matches_all_terms(monkeypatch, docs, rows, block, held):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    counts, held_by, want = {}, {}, {}
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        own = ["".join(c.lower() if c.isascii() else c for c in t) for t in own]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(own)
        held_by.setdefault(lang, Counter()).update(set(own))
    for lang, sources in counts.items():
        kept = [t for t, n in held_by[lang].items() if n >= 3]
        def frequencies(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 1) // total for t in kept}
        p = {s: frequencies(c) for s, c in sources.items()}
        whole = frequencies(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode()))[:most], 1):
                    want[lang, s, part, item] = (-value, rank)
    got = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in divergence.source_divergence(docs).collect()}
    assert any(v[0] == 0 for v in want.values()) and got == want


def test_divergence_of_no_documents(docs):
    assert divergence.source_divergence(docs.where("false")).count() == 0
