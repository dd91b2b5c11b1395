"""Near-duplicate documents: MinHash bands find candidates, odd sketches and full sets confirm.

An odd sketch folds a document's MinHash samples into a bitmap of parities.  Two bitmaps differ
in few bits when the sets behind them are similar, and for high similarities the number of
differing bits estimates the similarity far more precisely than equal samples would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanstack.llm.membership import possible_members
from beanstack.llm.text import mix, shingles, text_slices
from beanstack.operators.components import components
from beanstack.sources.scratch import saved

BANDS = 32
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-5
SKETCH_BITS = 512
#: A sketch rules a pair out only when its estimate lies this far below the threshold, five
#: standard deviations of the estimate or more.
MARGIN = 0.15
#: Shingles of one tile; a task compares two tiles at most.
TILE_SHINGLES = 1_000_000


def band_width(percent: int) -> int:
    """The widest band with which 32 bands still find all but ``MISS`` of the pairs."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** BANDS <= MISS]
    return max(fits, default=1)


def _sketcher(words: int, width: int):
    factors = mix(np.arange(1, BANDS * width + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    places = np.arange(BANDS * width, dtype=np.uint64) << np.uint64(32)
    bands = np.arange(BANDS, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, data, offsets in text_slices(batch["text"]):
                for own in shingles(data, offsets, words):
                    if not len(own):
                        rows.append((0, 0, 0, None, None))
                        continue
                    short = (own >> np.uint64(32)).astype(np.uint32)
                    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
                    for k in range(0, len(short), 512):
                        np.minimum(low, (short[k:k + 512, None] * factors).min(axis=0), out=low)
                    samples = mix(places + low)
                    parity = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64),
                                         minlength=SKETCH_BITS) & 1
                    keys = bands
                    for part in samples.reshape(BANDS, width).T:
                        keys = mix(keys * np.uint64(3) + part)
                    rows.append((len(own), int(own.sum().view(np.int64)),
                                 int(mix(own).sum().view(np.int64)), keys.view(np.int64),
                                 np.packbits(parity.astype(np.uint8)).tobytes()))
            n, one, two, keys, odd = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(odd, pa.binary())],
                ["id", "n_shingles", "set_1", "set_2", "bands", "odd"])

    return sketch


def link_tree(sets: list[np.ndarray], odd: np.ndarray, percent: int, samples: int
              ) -> list[tuple[int, int]]:
    """Links that connect every pair of sets that similar links connect, one per set at most.

    Walks breadth first, comparing each reached set with those not reached yet: size and odd
    sketch rule pairs out, the full sets decide the others.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)
    least = max(percent / 100 - MARGIN, 0)
    # Expected number of differing bits at that similarity.
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * samples * (1 - least)))
    waiting, found = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], reached = False, [root]
        while reached:
            u = reached.pop()
            other = np.flatnonzero(waiting)
            low, high = np.minimum(sizes[other], sizes[u]), np.maximum(sizes[other], sizes[u])
            other = other[100 * low >= percent * high]
            other = other[np.bitwise_count(odd[other] ^ odd[u]).sum(axis=1) <= most]
            if not len(other):
                continue
            own = ids[ends[u] - sizes[u]:ends[u]]
            marked[own] = True
            starts = np.cumsum(sizes[other]) - sizes[other]
            places = np.arange(sizes[other].sum()) + np.repeat(ends[other] - sizes[other] - starts, sizes[other])
            common = np.add.reduceat(marked[ids[places]].astype(np.int64), starts)
            marked[own] = False
            linked = other[100 * common >= percent * (sizes[other] + sizes[u] - common)]
            waiting[linked] = False
            reached += linked.tolist()
            found += [(int(v), u) for v in linked]
    return found


def _linker(words: int, percent: int, samples: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = [s for _, _, data, offsets in text_slices(pa.array(group["text"], pa.large_string()))
                for s in shingles(data, offsets, words)]
        odd = np.frombuffer(b"".join(group["odd"]), np.uint64).reshape(len(group), -1)
        filled = np.flatnonzero([len(s) > 0 for s in sets])
        ids = group["id"].to_numpy()[filled]
        tree = link_tree([sets[k] for k in filled], odd[filled], percent, samples) if len(filled) else []
        return pd.DataFrame({"a": [ids[a] for a, _ in tree], "b": [ids[b] for _, b in tree]}, dtype="int64")

    return link


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that chains of similar documents reach) and ``kept`` (it
    is that document).

    Equal sets are folded into one representative first, so thousands of copies cost as much
    as one.  Documents that share a band form a block; every similar pair lies in one block but
    for a chance of ``MISS``.  Blocks are cut into tiles of bounded size, and each pair of
    tiles is one task that compares full sets.  A block of very many different near copies thus
    takes more tasks, never a larger one.

    A null or empty text has no shingles and links with nothing.  Rows that share an id count
    as one document with several texts.  A row without an id keeps a null ``component_id``, and
    is kept.  Other columns are ignored.
    """
    width = band_width(percent)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = saved(docs.mapInArrow(
        _sketcher(words, width),
        "id long, n_shingles long, set_1 long, set_2 long, bands array<long>, odd binary"), "sketches")
    alike = ["n_shingles", "set_1", "set_2"]
    classes = sketches.where("n_shingles > 0").groupBy(*alike).agg(F.min("id").alias("rep"))
    classes = saved(classes.where("rep is not null"), "classes")

    own = sketches.join(classes, alike).where("id = rep")
    keys = saved(own.select("id", F.explode("bands").alias("band")), "bands")
    leaders = keys.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("b < top")
    blocks = components(keys.join(leaders, "band").select(F.col("id").alias("a"), "b"))
    blocks = blocks.union(blocks.select("component", "component")).distinct()
    members = saved(own.select("id", "n_shingles", "odd").join(blocks, F.col("id") == F.col("node")).drop("node"),
                    "members")
    compared_ids = members.select("id")
    tiles = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    members = members.join(tiles, "component").withColumn("tile", tile).withColumn(
        "other", F.explode(F.expr("if(tiles = 1, array(0), array_remove(sequence(0, tiles - 1), tile))")))
    # Most documents are in no block; their texts stay where they are.
    compared = possible_members(docs, "id", compared_ids, "maybe")
    links = compared.where("maybe").drop("maybe").join(members, "id").groupBy(
        "component", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"),
    ).applyInPandas(_linker(words, percent, BANDS * width), "a long, b long")

    labels = components(links)
    groups = classes.join(labels, F.col("rep") == F.col("node"), "left").select(
        *alike, F.coalesce("component", "rep").alias("component_id"))
    found = sketches.select("id", *alike).join(groups, alike, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, and one row per id.

    Rows without an id or without words are kept.
    """
    found = saved(near_duplicates(docs, id_column, text_column, words, percent), "groups").where("doc_id is not null")
    ids = docs.schema[id_column].dataType
    special = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("__kept")).where(
        "n > 1 or not __kept").select(F.col("doc_id").cast(ids).alias(id_column), "__kept")
    # Only documents that may go, or share their id, are shuffled.
    marked = possible_members(docs, id_column, special.select(id_column), "__maybe")
    copies = Window.partitionBy(id_column).orderBy(text_column)
    checked = marked.where("__maybe").join(special, id_column, "left").withColumn("__nth", F.row_number().over(copies)).where(
        "__kept is null or (__kept and __nth = 1)")
    return marked.where("not __maybe").select(docs.columns).unionByName(checked.select(docs.columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)
