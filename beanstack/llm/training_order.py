"""Token sequences written to disk in their final, shuffled training order.

A keyed permutation gives every sequence a global slot without any sorting by random numbers:
the slot of a sequence follows from its number alone.  Shards hold consecutive slots of equal
size, so a reader finds any slot by arithmetic, reads on in sequence, and resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanstack.llm.text import mix
from beanstack.llm.tokens import tokenizer_path, word_encoder
from beanstack.session import run_folder
from beanstack.sources.scratch import saved

SEQUENCE_TOKENS = 2048
STRIDE = 2 * SEQUENCE_TOKENS
#: Sequences of one shard, 4 MB.
SHARD_SEQUENCES = 1024
ROUNDS = 4


def permuted(number: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. count - 1``: a Feistel network over the next power of four,
    applied again to numbers that it carries beyond ``count`` (cycle walking)."""
    half = np.uint64(max(1, -(-int(count - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(2 * key + 1))
    out, open_ = number.astype(np.uint64), np.arange(len(number))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= count]
    return out.astype(np.int64)


def _cutter(path: str):
    """Cut each task's stream of tokens into sequences; only its last one is padded with zeros."""
    names = ["part", "number", "n_tokens", "doc_ids", "ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(path), TaskContext.get().partitionId(), 0
        held, docs, rows = bytearray(), [], []
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                held += np.frombuffer(encoder.encode(text.as_py()), "<u4").astype("<u2").tobytes()
                docs.append(doc)
                at = 0
                while len(held) - at >= STRIDE:
                    rows.append((part, number, SEQUENCE_TOKENS, docs, bytes(held[at:at + STRIDE])))
                    number, at = number + 1, at + STRIDE
                    docs = [doc] if len(held) > at else []
                del held[:at]
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if held:
            rows.append((part, number, len(held) // 2, docs, bytes(held.ljust(STRIDE, b"\0"))))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut


def _fill_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sequences of each shard; they arrive sorted by slot."""
    held: list[dict] = []

    def shard() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "shard": held[0]["shard"], "n_tokens": [r["n_tokens"] for r in held],
            "doc_ids": [r["doc_ids"] for r in held], "payload": b"".join(r["ids"] for r in held)}], pa.schema([
                ("shard", pa.int64()), ("n_tokens", pa.list_(pa.int64())),
                ("doc_ids", pa.list_(pa.list_(pa.int64()))), ("payload", pa.binary())]))

    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["shard"] != row["shard"]:
                yield shard()
                held = []
            held.append(row)
    if held:
        yield shard()


def write_training_order(docs: DataFrame, path: str, key: int = 1, tokenizer: str | None = None,
                         id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise documents, cut them into sequences of 2048 ids and write them in training order.

    The table at ``path`` has one row per shard: its number, the real tokens and the documents of
    each of its 1024 sequences, and ``payload``, the ids as 2-byte little-endian integers, 4096
    bytes a sequence.  Slot ``s`` starts at byte ``s % 1024 * 4096`` of shard ``s // 1024``.

    Each task pads its last sequence with zeros.  A null or empty text is one end-of-text id, a
    null id stays null, and repeated rows are written as often as they occur.  An empty table
    gives no shards.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sequences = saved(docs.mapInArrow(_cutter(tokenizer or tokenizer_path()), (
        "part long, number long, n_tokens long, doc_ids array<long>, ids binary")), "sequences", "zstd")
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    parts = saved(parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")), "parts")
    count = sequences.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), count, key))

    placed = sequences.join(parts, "part").withColumn("slot", slot(F.col("before") + F.col("number")))
    placed = placed.select(F.floor(F.col("slot") / SHARD_SEQUENCES).alias("shard"), "slot", "n_tokens", "doc_ids", "ids")
    placed.repartitionByRange("shard").sortWithinPartitions("slot").mapInArrow(_fill_shards, (
        "shard long, n_tokens array<long>, doc_ids array<array<long>>, payload binary")).write.parquet(path, compression="zstd")


def _slot_bytes(payload: Column, place: Column) -> Column:
    return F.substring(payload, place * STRIDE + 1, F.lit(STRIDE))


def read_training_order(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """Sequences from slot ``first`` up to, not including, ``last``: ``slot, n_tokens, doc_ids, ids``.

    Only the shards that hold them are read, so training resumes at any slot.
    """
    shards = spark.read.parquet(path).where(F.col("shard") >= first // SHARD_SEQUENCES)
    if last is not None:
        shards = shards.where(F.col("shard") * SHARD_SEQUENCES < last)
    rows = shards.select("shard", "doc_ids", "payload", F.posexplode("n_tokens").alias("place", "n_tokens"))
    slot = F.col("shard") * SHARD_SEQUENCES + F.col("place")
    rows = rows.select(slot.alias("slot"), "n_tokens", F.col("doc_ids")[F.col("place")].alias("doc_ids"),
                       _slot_bytes(F.col("payload"), F.col("place")).alias("ids"))
    return rows.where((F.col("slot") >= first) & (F.lit(last is None) | (F.col("slot") < (last or 0))))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot, shard and contents of every training sequence, read back from the written shards."""
    path = run_folder(spark, "training-order")
    write_training_order(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_training_order(spark, path).select(
        "slot", F.floor(F.col("slot") / SHARD_SEQUENCES).alias("shard"),
        (F.col("slot") % SHARD_SEQUENCES * STRIDE).alias("byte_offset"), "n_tokens",
        F.crc32("ids").alias("ids_crc32"), "doc_ids")
