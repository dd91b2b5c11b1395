"""Personal data in texts: fixed patterns, and a conditional random field that adds to them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.llm.chain import LinearChain
from beanstack.llm.text import small_batches, text_slices

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, str]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit, an @, or an (at) or [at] in its place; others are never personal data, but
#: serve as cues.  Each word is tried once, from its start.
_TELLING_WORD = re.compile(r"(?<!\S)[^\s0-9@(\[]*+(?:[(\[](?!at[)\]])[^\s0-9@(\[]*+)*+(?:[0-9@]|[(\[]at[)\]])\S*+")
_CUE = re.compile(r"[^\W\d_]+")
#: Longer words, such as addresses of pages or packed JSON, are judged part by part.
LONG = 64
_PART = re.compile(r"[^=:,;&?\"'{}<>|]+")
#: Characters before and after a run of telling words in which its cues are looked for.
REACH = 40
_EDGES = "\"',.;:<>[]{}|*#$%&="

#: Invented examples, none of them real, that teach the field; a bracket holds a kind and its words.
EXAMPLES = """
write to [email ana.berg@post7.example.org] before noon
reach us at [email info(at)shop3.example] or by mail
my mail is [email j.doe12[at]mail5.example.net] thanks
send it to [email sales@inner4host] today
mail [email eva.holm(at)example.org] if you can
ask [email tom[at]example.net] about it
login from [ip 10.20.30.40] was refused
the host [ip 2001:db8:0:0:8:800:200c:417a] went down
server [ip fe80::1ff:fe23:4567:890a] and router
paid with [card 4111 1111 1111 1111] at the desk
card [card 5500.0000.0000.0004] expires soon
card number [card 4012/8888/8888/1881] on file
the number [card 378282246310005] was charged
call [phone +1 (555) 010-2233] after six
call [phone (555) 010-7788] after six
phone [phone 555-010-9921] and ask
ring [phone 030/5550 1234] in the morning
tel [phone 0555 010 44 55] or come by
fax [phone +49 30 5550 1122] only
my number is [phone 555.010.3344] now
call [phone 5550107788] today
phone [phone 5550102291] or write
order 5550104432 was shipped
item 5550103319 is sold out
case 5550109924 was closed
record 5550101187 of the table
token = [secret "9f3b1c77aa20e4d05b6c8f1290ab34cd56ef7812"] in the file
key [secret AKX7Q2M9Z4T8R1W6Y3P5] was leaked
password: [secret "b7Kq92LmZx41TrWp"] for tests
secret = [secret "00aa11bb22cc33dd44ee55ff6677889900aabbcc"] there
token [secret xk_live_8a7s6d5f4g3h2j1k0l9q] is live
it was in 1998 and again in 2004
version 3. of the licence from 29 June 2007
licensed under 4.0 terms and 2.1 later
see page 12 and 13 for more
about 1,200 people and 35.7 percent
the 3rd and 21st of May
room 101 at 10:30 on 2024-05-17
order 23904 has 3 items at 4.99 each
section 2.3.1 and figure 7b
a 1.5 to 2 ratio over 100,000 rows
meet @home or @7 in the evening
in 12/05/2021 it rose 3.5% to 48.20
numbers 5 6 7 8 9 10 in a row
model x200 and h2o or b2b
12 | 15 | 18 | 21 | 30
2390409500648960 is only a long number
"""


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _is_card(text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(re.sub(r"[^0-9]", "", text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from each @ backwards, in time proportional to the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free, "email"
        at = text.find("@", free)


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind; those that fail their check are left out."""
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(
        len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if _is_phone(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@lru_cache(maxsize=20_000)
def _features(shape: str) -> tuple[str, ...]:
    """Features of a word whose digits are written 0 and whose letters a or A."""
    digits, letters = shape.count("0"), shape.count("a") + shape.count("A")
    return (f"shape {re.sub(r'(.)\1+', r'\1', shape)}", f"digits {min(digits, 17)}", f"letters {min(letters, 8)}",
            f"long {len(shape) // 8}", f"mixed {digits > 3 and letters > 3}", f"marks {re.sub(r'[0aA]', '', shape)[:4]}")


def _shape(word: str) -> str:
    word = re.sub(r"[0-9]", "0", word)
    return re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word)


def _cues(text: str, run: list[tuple[int, int]]) -> tuple[list[str], list[str]]:
    """Features from the two ordinary words before a run and from the one after it."""
    start, end = run[0][0], run[-1][1]
    ahead = text[max(start - REACH, 0):start]
    for m in _TELLING_WORD.finditer(ahead):
        ahead = " " * m.end() + ahead[m.end():]
    return ([f"follows {w.lower()}" for w in _CUE.findall(ahead)[-2:]],
            [f"precedes {w.lower()}" for w in _CUE.findall(text[end:end + REACH])[:1]])


def _run_features(text: str, run: list[tuple[int, int]], cues: bool = True) -> list[list[str]]:
    """Features of each word of a run: its own, its neighbours' shapes and the ordinary words around.

    An ordinary word is always outside, so it parts the sequence, and all that it tells about the
    words next to it are these features.  A number may have several words; the first five see what
    the run follows.
    """
    words = [text[a:b] for a, b in run]
    shapes = [_shape(w) for w in words]
    padded = ["", *shapes, ""]
    # Long shapes hardly recur, and would only fill the cache.
    out = [[*(_features if len(s) <= LONG else _features.__wrapped__)(s), f"before {re.sub(r'(.)\1+', r'\1', a)}", f"after {re.sub(r'(.)\1+', r'\1', b)}"]
           for a, s, b in zip(padded, shapes, padded[2:])]
    for own, word in zip(out, words):
        if "(at)" in word or "[at]" in word:
            own.append("written at")
    if cues:
        before, after = _cues(text, run)
        for own in out[:5]:
            own += before
        out[-1] += after
    return out


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring telling words; an ordinary word ends a run, and each part of a long one is its own."""
    run: list[tuple[int, int]] = []
    for m in _TELLING_WORD.finditer(text):
        if m.end() - m.start() > LONG:
            if run:
                yield run
            run = []
            yield from ([part.span()] for part in _PART.finditer(text, *m.span()) if _TELLING_WORD.match(part[0]))
            continue
        if run and text[run[-1][1]:m.start()].strip():
            yield run
            run = []
        run.append(m.span())
    if run:
        yield run


@lru_cache(maxsize=1)
def trained_field() -> LinearChain:
    """The field trained on the labelled examples, in a few seconds."""
    sequences = []
    for line in EXAMPLES.strip().splitlines():
        text, spans, at = "", [], 0
        for m in re.finditer(r"\[(email|ip|card|phone|secret) (.*?)\](?= |$)", line):
            text += line[at:m.start()]
            spans.append((len(text), len(text) + len(m[2]), KINDS.index(m[1]) + 1))
            text, at = text + m[2], m.end()
        text += line[at:]
        for run in _runs(text):
            truth = [next((k for a, b, k in spans if a <= start and end <= b), 0) for start, end in run]
            # Learned with and without cues, so that unknown words around do not weaken the rest.
            sequences += [(_run_features(text, run, cues), truth) for cues in (True, False)]
    field = LinearChain(len(KINDS) + 1)
    field.fit(sequences)
    return field


def _plausible(kind: str, text: str) -> bool:
    if kind == "card":
        return _is_card(text)
    if kind == "phone":
        return _is_phone(text) and not re.search(r"[^0-9()+./\s-]", text)
    if kind == "secret":
        return len(text) >= 16 and bool(re.search("[0-9]", text)) and bool(re.search("[A-Za-z]", text))
    if kind == "ip":
        return text.count(":") >= 4 and not re.search(r"[^0-9A-Fa-f:]", text)
    return bool(re.fullmatch(r"[\w.%+-]+(@|\(at\)|\[at\])[\w.-]+", text))


def added_spans(texts: list[str], fixed: list[list[Span]], field: LinearChain) -> list[list[Span]]:
    """Spans that the field finds outside the fixed ones, decoded for all texts together."""
    runs = [(k, run) for k, text in enumerate(texts) for run in _runs(text)]
    scores = [field.emissions(_run_features(texts[k], run)) for k, run in runs]
    out: list[list[Span]] = [[] for _ in texts]
    for (k, run), labels in zip(runs, field.decode(scores)):
        taken = [(a, b) for a, b, _ in fixed[k] if a < run[-1][1] and b > run[0][0]]
        first = 0
        for last in range(1, len(run) + 1):
            if last < len(run) and labels[last] == labels[first]:
                continue
            if labels[first]:
                kind = KINDS[labels[first] - 1]
                start, end = run[first][0], run[last - 1][1]
                own = texts[k][start:end]
                start += len(own) - len(own.lstrip(_EDGES))
                end = max(end - (len(own) - len(own.rstrip(_EDGES))), start)
                if _plausible(kind, texts[k][start:end]) and all(b <= start or a >= end for a, b in taken):
                    out[k].append((start, end, kind))
            first = last
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _all_spans(texts: pa.Array, field: LinearChain) -> Iterator[tuple[list[Span], list[Span]]]:
    """Fixed spans and all spans of each text; only texts with a digit, an @, or an (at or [at are looked at."""
    telling = np.zeros(256, bool)
    telling[[*range(48, 58), 64]] = True
    for first, last, data, offsets in text_slices(texts):
        marked = telling[data]
        marked[:-2] |= ((data[:-2] == ord("(")) | (data[:-2] == ord("["))) & (data[1:-1] == ord("a")) & (data[2:] == ord("t"))
        marks = np.append(0, np.cumsum(marked))
        some = np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]])
        own = [data[offsets[k]:offsets[k + 1]].tobytes().decode() for k in some]
        fixed = [fixed_spans(text) for text in own]
        more = added_spans(own, fixed, field)
        found = {k: (f, sorted(f + m, key=lambda s: (s[0], KINDS.index(s[2])))) for k, f, m in zip(some, fixed, more)}
        yield from (found.get(k, ([], [])) for k in range(last - first))


def _detector(field: LinearChain):
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(_all_spans(batch["text"], field))
            counts = [pa.array([sum(s[2] == kind for s in fixed) for fixed, _ in spans], pa.int64())
                      for kind in KINDS[:4]]
            digests = [hashlib.sha256(_written(fixed).encode()).hexdigest() for fixed, _ in spans]
            every = [_written(spans) for _, spans in spans]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(every, pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS[:4]), "base_sha256", "spans"])

    return detect


def detected(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in whole texts, one row per document.

    Returns ``doc_id``, the numbers of e-mail addresses, IP addresses, card and phone numbers
    that the fixed patterns find, ``base_sha256`` over those spans, and ``spans`` with all of
    them: ``kind:start:end`` in code points, by start, then kind.  The field adds other
    notations of the same kinds, and secrets such as access tokens, where no fixed span lies.

    A null or empty text has no spans.  Repeated rows are treated alike, other columns are
    ignored, and an empty table gives no rows.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _detector(trained_field()), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    All other columns, and null texts, stay as they are.
    """
    field = trained_field()

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            texts = batch[text_column].to_pylist()
            for k, (_, spans) in enumerate(_all_spans(batch[text_column], field)):
                kept, at = [], 0
                for start, end, kind in spans:
                    if start >= at:
                        kept += [texts[k][at:start], f"<{kind}>"]
                    at = max(at, end)
                if spans:
                    texts[k] = "".join([*kept, texts[k][at:]])
            columns = [pa.array(texts, batch.schema.field(c).type) if c == text_column else batch[c]
                       for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return detected(spark.read.parquet(f"{data_dir}/documents.parquet"))
