"""Removal of long passages that repeat across documents, by distributed prefix doubling.

A rank stands for a string of known length: equal strings have equal ranks.  Prefix doubling
ranks short strings first, drops the positions whose rank is unique, and joins the ranks of
neighbouring strings into those of strings twice as long, until the wanted length is reached.

Here the first ranks are those of 25-byte strings, at sampled positions: of the 26 such strings
in any 50 bytes the one with the smallest rank is taken, so equal passages take equal samples.
Samples that no second document shares are dropped; about five sixths go.  The pairs of ranks at
distance 25 around the others then rank all their 50-byte strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.llm.text import byte_codes, mix, prefix_hashes, range_hash, text_slices

HALF = 25
LENGTH = 2 * HALF
#: Strings of 50 bytes that share one sample, at most; longer runs are cut.
RUN = 32
#: Text behind the samples of one rank range; bounds the memory of a sorting task.
RANGE_BYTES = 16_000_000
#: Documents that a task turns into packets, or cuts, at a time.
ROWS = 2000
BLOCK_BYTES = 250_000

#: Places whose strings are looked at together.
PLACES = 50_000

_PACKET = "range int, doc binary, docs binary, at binary, rank binary"
_TEXT_PACKET = "range int, doc binary, local binary, at binary, copies binary, rank binary, n binary, text binary"


def _ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all 25-byte strings of ``data``."""
    places = np.arange(max(len(data) - HALF + 1, 0))
    return range_hash(prefix_hashes(data, byte_codes(lower=False)), places, places + HALF)


def _samples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 50-byte strings with one sample: their document, first string, rank and number."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    low, span = _ranks(data), 1
    while 2 * span <= HALF + 1:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[:count], low[HALF + 1 - span:][:count])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(doc[:count] == doc[LENGTH - 1:])
    low, owner = low[inside], doc[inside]
    new = np.append(True, (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]))[:len(low)]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(low)))
    pieces = -(-lengths // RUN)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(starts, pieces) + RUN * nth
    number = np.minimum(np.repeat(lengths, pieces) - RUN * nth, RUN)
    return owner[first], inside[first] - offsets[owner[first]], low[first], number


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(k, ROWS) for k in range(0, batch.num_rows, ROWS))


def _halves(at: np.ndarray) -> bytes:
    """Places with their upper halves apart; these are mostly zero and compress well."""
    return at.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [f.split()[0] for f in schema.split(", ")]
    types = [pa.int32()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(types)], names)


def _packets(ids, doc, at, rank, number, ranges: int) -> pa.RecordBatch:
    """One row per rank range with the samples that fall into it.

    Samples come by document, so each document is named once with the number of its samples.
    Half of each rank is enough: a chance match only makes one more candidate.
    """
    place = (rank % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    used, first = np.unique(place[order], return_index=True)
    rows = []
    for k, own in zip(used, np.split(order, first[1:])):
        new = np.flatnonzero(np.append(True, np.diff(doc[own]) != 0))
        rows.append((int(k), ids[doc[own][new]].tobytes(), np.diff(np.append(new, len(own))).astype(np.uint32).tobytes(),
                     _halves(at[own]), (rank[own] >> np.uint64(32)).astype(np.uint32).tobytes()))
    return _batch(rows, _PACKET)


def _text_packets(ids, doc, at, rank, number, texts: list[bytes], ranges: int) -> pa.RecordBatch:
    """One row per rank range with the texts behind its samples, each text once.

    A passage that thousands of documents hold thus brings its text once per batch, and a few
    bytes for every document.
    """
    index: dict[bytes, int] = {}
    kind = np.array([index.setdefault(t, len(index)) for t in texts])
    distinct, first = list(index), np.unique(kind, return_index=True)[1]
    place = (rank % np.uint64(ranges)).astype(np.int64)
    order = np.lexsort((kind, place))
    used, starts = np.unique(place[order], return_index=True)
    rows = []
    for k, own in zip(used, np.split(order, starts[1:])):
        kinds, begin = np.unique(kind[own], return_index=True)
        who, local = np.unique(doc[own], return_inverse=True)
        rows.append((int(k), ids[who].tobytes(), local.astype("<u2").tobytes(), _halves(at[own]),
                     np.diff(np.append(begin, len(own))).astype("<u4").tobytes(), rank[first[kinds]].tobytes(),
                     number[first[kinds]].astype(np.uint8).tobytes(), b"".join(distinct[j] for j in kinds)))
    return _batch(rows, _TEXT_PACKET)


def _sampler(ranges: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            ids = batch["id"].to_numpy(zero_copy_only=False)
            parts = [(first + doc, *rest) for first, _, data, offsets in text_slices(batch["text"], BLOCK_BYTES)
                     for doc, *rest in [_samples(data, offsets)]]
            if parts:
                yield _packets(ids, *(np.concatenate(c) for c in zip(*parts)), ranges)

    return sample


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _places(table: pa.Table) -> np.ndarray:
    halves = [np.frombuffer(p, "<u2").reshape(2, -1).T for p in table["at"].to_pylist()]
    return np.ascontiguousarray(np.concatenate(halves)).view("<u4")[:, 0].astype(np.int64)


def _shared(table: pa.Table) -> pa.Table:
    """Samples whose rank occurs in at least two documents."""
    doc = np.repeat(_joined(table, "doc", "i8"), _joined(table, "docs", "u4"))
    at, rank = _places(table), _joined(table, "rank", "u4")
    order = np.argsort(rank, kind="stable")
    starts = np.flatnonzero(np.append(True, rank[order][1:] != rank[order][:-1]))
    low, high = np.minimum.reduceat(doc[order], starts), np.maximum.reduceat(doc[order], starts)
    own = order[np.repeat(low != high, np.diff(np.append(starts, len(order))))]
    return pa.table({"doc": doc[own], "at": at[own].astype(np.int32)})


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pa.array([pa.decompress(z, n, "zstd", asbytes=True) if n else b""
                     for z, n in zip(batch["packed"].to_pylist(), batch["n_bytes"].to_pylist())], pa.large_binary())


def _doubler(ranges: int):
    """Send the text around every shared sample to its rank range."""
    def double(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            batch = batch.filter(batch["at"].is_valid())
            ids, parts, texts = batch["id"].to_numpy(zero_copy_only=False), [], []
            wanted = batch["at"]
            for first, last, data, offsets in text_slices(_texts(batch).cast(pa.large_string()), BLOCK_BYTES):
                doc, at, rank, number = _samples(data, offsets)
                asked = [np.asarray(wanted[k].values) for k in range(first, last)]
                keys = np.repeat(np.arange(last - first), [len(a) for a in asked]) << 32 | np.concatenate(asked)
                own = np.isin(doc << 32 | at, keys)
                doc, at, rank, number = doc[own], at[own], rank[own], number[own]
                begin, raw = offsets[doc] + at, data.tobytes()
                texts += [raw[a:b] for a, b in zip(begin.tolist(), (begin + number + LENGTH - 1).tolist())]
                parts.append((first + doc, at, rank, number))
            if texts:
                yield _text_packets(ids, *(np.concatenate(c) for c in zip(*parts)), texts, ranges)

    return double


def _spread(counts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The numbers ``firsts[k], firsts[k] + 1, ...``, as many as ``counts[k]``, for every k."""
    return np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)


def _repeated(table: pa.Table) -> pa.Table:
    """For each shared sample, which of its 50-byte strings also start in an earlier document.

    Strings are compared once per text of a packet, with the first document that holds it; its
    other documents only look up the result.
    """
    ids, at, copies = _joined(table, "doc", "i8"), _places(table), _joined(table, "copies", "u4").astype(np.int64)
    local = [np.frombuffer(b, "<u2") for b in table["local"].to_pylist()]
    known = np.array([len(b) // 8 for b in table["doc"].to_pylist()])
    doc = ids[np.concatenate(local) + np.repeat(np.cumsum(known) - known, [len(x) for x in local])]
    rank, data = _joined(table, "rank", "u8"), _joined(table, "text", "u1")
    number = _joined(table, "n", "u1").astype(np.int64)
    member, size = np.cumsum(copies) - copies, number + LENGTH - 1
    holder = np.minimum.reduceat(doc, member)
    order = np.argsort(rank, kind="stable")
    # A block holds whole groups of equal samples; only a single group makes it longer.
    new = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
    block_of = (np.cumsum(size[order]) // BLOCK_BYTES)[new]
    cuts = new[np.flatnonzero(np.diff(block_of)) + 1]
    begin, found = np.cumsum(size) - size, []
    for block in np.split(order, cuts):
        run = np.repeat(np.arange(len(block)), number[block])
        nth = _spread(number[block], np.zeros(len(block), np.int64))
        text = data[_spread(size[block], begin[block])]
        half = _ranks(text)
        start = (np.cumsum(size[block]) - size[block])[run] + nth
        whole = mix(half[start] * np.uint64(3) + half[start + HALF])
        sample = rank[block][run]
        by = np.lexsort((sample, whole))
        fresh = np.append(True, (np.diff(whole[by]) != 0) | (np.diff(sample[by]) != 0))
        earliest = np.full((len(block), RUN), np.iinfo(np.int64).max)
        earliest[run[by], nth[by]] = np.minimum.reduceat(holder[block][run[by]], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        members, texts = _spread(copies[block], member[block]), np.repeat(np.arange(len(block)), copies[block])
        for k in range(0, len(members), PLACES):
            own = members[k:k + PLACES]
            bits = ((earliest[texts[k:k + PLACES]] < doc[own, None]) << np.arange(RUN)).sum(axis=1)
            some = bits > 0
            found.append(pa.table({"doc": doc[own][some], "at": at[own][some].astype(np.int32), "bits": bits[some]}))
    return pa.concat_tables(found)


def _cutter(with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the covered bytes out of each text."""
        for batch in _pieces(batches):
            rows = []
            for text, found in zip(_texts(batch).to_pylist(), batch["found"]):
                data, cover = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, np.int32)
                if found.is_valid and len(found.values):
                    at, bits = (np.asarray(found.values.field(c)).astype(np.int64) for c in ("at", "bits"))
                    start = (at[:, None] + np.arange(RUN))[(bits[:, None] >> np.arange(RUN) & 1) == 1]
                    # Rows that share an id may be shorter than the text in which a place was found.
                    start = start[start + LENGTH <= len(text)]
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + LENGTH, -1)
                gone = np.cumsum(cover)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone)) if len(gone) else 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            columns = [pa.array([r[c] for r in rows], t) for c, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return cut


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        texts = [(t or "").encode() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([len(t) for t in texts], pa.int64()),
             pa.array([pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts], pa.binary())],
            ["id", "n_bytes", "packed"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every byte that a 50-byte string covers which also starts in an earlier document.

    Earlier means a smaller id.  Texts are judged as UTF-8 bytes on the input as it is, strings
    never cross documents, and overlapping strings count.  Returns one row per input row:
    ``doc_id, n_bytes, n_removed, n_spans`` (runs removed), ``kept_sha256`` and ``kept``, the
    remaining bytes, which may end within a character; null without ``with_text``.

    A null text is empty.  Texts under 50 bytes, and rows without an id, stay whole and remove
    nothing elsewhere.  Rows that share an id are one document with several texts, which never
    remove each other.  Strings count as equal when two 64-bit ranks agree.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = known.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = int(size // RANGE_BYTES) + 1
    packed = docs.mapInArrow(_pack, "id long, n_bytes long, packed binary")
    shared = known.mapInArrow(_sampler(ranges), _PACKET).groupBy("range").applyInArrow(_shared, "doc long, at int")
    shared = shared.groupBy("doc").agg(F.collect_list("at").alias("at"))
    # Both joins take all texts by id, so Spark shuffles the texts once and reuses them.
    found = packed.join(shared, F.col("id") == F.col("doc"), "left").drop("doc").mapInArrow(_doubler(ranges), _TEXT_PACKET)
    found = found.groupBy("range").applyInArrow(_repeated, "doc long, at int, bits long")
    found = found.groupBy("doc").agg(F.collect_list(F.struct("at", "bits")).alias("found"))
    return packed.join(found, F.col("id") == F.col("doc"), "left").drop("doc").mapInArrow(
        _cutter(with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and what stays."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False).drop("kept")
