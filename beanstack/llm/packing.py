"""Cost-balanced packing of tokenised documents into training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.llm.tokens import tokenizer_path, word_encoder

CAPACITY = 4096
#: Tokens packed together; bounds the memory of a task.
BLOCK_TOKENS = 2_000_000
#: Quadratic attention cost of a token pair against the linear cost of one token, for a model
#: about a thousand units wide.
ATTENTION_SHARE = 1 / 6144

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def piece_cost(length):
    """Estimated training cost of a piece: linear layers plus attention within the piece."""
    return length + ATTENTION_SHARE * length * length


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns ``(document, start, length, sequence, offset)``.

    Whole multiples of the capacity fill sequences of their own.  The rest goes, longest first,
    to the cheapest sequence with room for it.  What finds no room whole is cut to fill the
    remaining gaps, and the final tokens form sequences whose lengths are powers of two.  So no
    sequence needs padding when the capacity is a power of two.
    """
    pieces, used = [], 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, lengths[doc] - capacity + 1, capacity):
            pieces.append((int(doc), start, capacity, used, 0))
            used += 1
    rest = lengths % capacity
    start = lengths - rest
    count = int(rest.sum()) // capacity
    cost, room, over = np.zeros(count), np.full(count, capacity), []

    def place(doc: int, length: int, to: int) -> None:
        pieces.append((int(doc), int(start[doc]), int(length), used + to, int(capacity - room[to])))
        start[doc] += length
        rest[doc] -= length
        room[to] -= length
        cost[to] += piece_cost(length)

    for doc in np.argsort(-rest, kind="stable"):
        fits = np.where(room >= rest[doc], cost, np.inf)
        to = int(fits.argmin()) if count else 0
        if rest[doc] and count and fits[to] < np.inf:
            place(doc, rest[doc], to)
        elif rest[doc]:
            over.append(doc)
    gaps = [int(k) for k in np.argsort(cost, kind="stable") if room[k]]
    tail = int(rest.sum()) - int(room.sum())
    sizes = [1 << bit for bit in reversed(range(tail.bit_length())) if tail >> bit & 1]
    gaps += range(count, count + len(sizes))
    room, cost = np.append(room, sizes).astype(np.int64), np.append(cost, np.zeros(len(sizes)))
    whole = np.append(np.full(count, capacity), sizes).astype(np.int64)
    for doc in over:
        while rest[doc]:
            to = gaps[0]
            length = min(rest[doc], room[to])
            pieces.append((int(doc), int(start[doc]), int(length), used + to, int(whole[to] - room[to])))
            start[doc] += length
            rest[doc] -= length
            room[to] -= length
            if not room[to]:
                gaps.pop(0)
    return pieces


def _packer(path: str, with_ids: bool):
    def block(ids: list, texts: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(t) // 4 for t in texts], np.int64)
        rows = []
        for doc, start, length, sequence, offset in pack(lengths):
            own = texts[doc][4 * start:4 * (start + length)]
            rows.append((ids[doc], start, length, zlib.crc32(own), int(lengths[doc]),
                         first + sequence, offset, own if with_ids else None))
        types = [pa.int64()] * 7 + [pa.binary()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, names), max(r[5] for r in rows) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        ids, texts, held = [], [], 0
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids.append(doc.as_py())
                texts.append(encoder.encode(text.as_py()))
                held += len(texts[-1]) // 4
                if held >= BLOCK_TOKENS:
                    out, sequence = block(ids, texts, sequence)
                    yield out
                    ids, texts, held = [], [], 0
        if ids:
            yield block(ids, texts, sequence)[0]

    return run


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most 4096 tokens.

    Returns one row per piece: its document, the document's ids before it (``start``), its
    ``length``, the CRC-32 of its ids as 4-byte little-endian integers, the document's total
    tokens with the closing end-of-text id, the sequence, the place in it, and with
    ``with_ids`` the ids themselves.

    Each task packs its own documents in blocks of two million tokens, so nothing is shuffled.
    A null or empty text is one end-of-text id; a null id stays null, repeated rows are packed
    as often as they occur, and other columns are ignored.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = docs.mapInArrow(_packer(tokenizer or tokenizer_path(), with_ids), PIECES)
    return pieces if with_ids else pieces.drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), with_ids=False)
