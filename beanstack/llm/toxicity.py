"""Toxicity scores from a bidirectional recurrent network over overlapping word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.llm.gru import AttentiveGru, _sigmoid
from beanstack.llm.text import byte_codes, mix, prefix_hashes, range_hash, small_batches, text_slices, word_bounds
from beanstack.sources.scratch import saved

#: Labelled documents that the model learns from, and their longest text; scoring has no limits.
TRAIN_DOCUMENTS = 6000
TRAIN_CHARACTERS = 6000
WINDOW = 48
STEP = 32
EPOCHS = 8
#: Small samples are passed over more often, up to this many documents in all.
SHOWN_DOCUMENTS = 40_000
LETTER_RUNS = 1 << 15
#: Learned vectors, shared by all words and by the first and last letters of words.
VECTORS = 1 << 16
#: A word counts as telling when its frequencies differ by this many standard errors.
TELLING = 2.5

#: ASCII bytes other than letters and digits stand between words; other bytes belong to letters.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _letter_runs(data: np.ndarray) -> np.ndarray:
    """A table place for the three bytes that start at each position, A-Z counting as a-z."""
    codes = byte_codes(lower=True)[data]
    codes = np.append(codes, np.zeros(2, np.uint64))
    return (mix(codes[:-2] + codes[1:-1] * np.uint64(3) + codes[2:] * np.uint64(9)) % np.uint64(LETTER_RUNS)).astype(np.int64)


def _shifted_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log ratio of two document frequencies, 0 where it may be chance."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    error = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.where(np.abs(ratio) > TELLING * error, ratio, 0).astype(np.float32)


class WordOdds:
    """How much more often words and runs of three letters occur in toxic documents."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        words, labels = [], []
        runs = np.zeros((2, LETTER_RUNS))
        for first, _, data, offsets in text_slices(texts):
            start, end, word = word_bounds(data, offsets, _MARKS)
            hashes = range_hash(prefix_hashes(data, byte_codes(lower=True)), start, end)
            places = _letter_runs(data)
            for k in range(len(offsets) - 1):
                own = np.unique(hashes[word[k]:word[k + 1]])
                words.append(own)
                labels.append(np.full(len(own), toxic[first + k]))
                runs[int(toxic[first + k]), np.unique(places[offsets[k]:offsets[k + 1]])] += 1
        n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
        keys, inverse = np.unique(np.concatenate([np.zeros(1, np.uint64), *words]), return_inverse=True)
        label = np.concatenate([[False], *labels]).astype(bool)
        odds = _shifted_odds(np.bincount(inverse[label], minlength=len(keys)),
                             np.bincount(inverse[~label], minlength=len(keys)), n_toxic, n_clean)
        odds[0] = 0
        telling = (odds != 0) | (np.arange(len(keys)) == 0)
        self.keys, self.odds = keys[telling], odds[telling]
        self.runs = _shifted_odds(runs[1], runs[0], n_toxic, n_clean)

    def features(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Odds of each word and of its letters, and its length; a last row of zeros pads windows."""
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        sums = np.append(0, np.cumsum(self.runs[_letter_runs(data)], dtype=np.float64))
        length = end - start
        features = np.stack([
            np.where(self.keys[place] == hashes, self.odds[place], 0),
            (sums[np.maximum(end - 2, start)] - sums[start]) / np.maximum(length - 2, 1),
            np.minimum(length, 20) / 10], axis=1).astype(np.float32)
        return np.append(features, np.zeros((1, 3), np.float32), axis=0)


def _windows(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and mask of all overlapping windows, and each document's first window.

    ``word`` holds each document's first word; the place after the last word pads the windows.
    """
    count = np.diff(word)
    windows = 1 + np.maximum(-(-(count - WINDOW) // STEP), 0)
    first = np.append(0, np.cumsum(windows))
    doc = np.repeat(np.arange(len(count)), windows)
    begin = word[doc] + STEP * (np.arange(first[-1]) - first[doc])
    place = begin[:, None] + np.arange(WINDOW)
    mask = place < word[doc + 1][:, None]
    return np.where(mask, place, word[-1]), mask.astype(np.float32), first


def _described(odds: WordOdds, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and vector places of all words, with one row more for padding, and first words."""
    start, end, word = word_bounds(data, offsets, _MARKS)
    prefixes = prefix_hashes(data, byte_codes(lower=True))
    hashes = range_hash(prefixes, start, end)
    parts = [hashes, range_hash(prefixes, start, np.minimum(start + 4, end)) + np.uint64(1),
             range_hash(prefixes, np.maximum(end - 4, start), end) + np.uint64(2)]
    places = (mix(np.stack(parts, axis=1)) % np.uint64(VECTORS)).astype(np.int32)
    return odds.features(data, start, end, hashes), np.append(places, np.zeros((1, 3), np.int32), axis=0), word


class ToxicityModel:
    """Learns from documents with one label each; a document is as toxic as its worst window."""

    def __init__(self, texts: list[str], toxic: list[int], seed: int = 1):
        texts, label = pa.array(texts, pa.large_string()), np.array(toxic, bool)
        rng = np.random.default_rng(seed)
        self.net = AttentiveGru(3, VECTORS, seed=seed)
        self.odds = WordOdds(texts, label)
        if label.all() or not label.any():
            self.net.p["out"][:] = 0
            self.net.p["bias"][:] = 0 if not len(label) else 3 if label.all() else -3
            return
        # The network sees each half with the odds of the other half, as it will see new texts.
        half, parts = np.arange(len(label)) % 2 == 0, []
        for own in (half, ~half):
            odds = WordOdds(texts.filter(pa.array(~own)), label[~own])
            for first, last, data, offsets in text_slices(texts.filter(pa.array(own))):
                features, places, word = _described(odds, data, offsets)
                words, mask, starts = _windows(word)
                parts.append((features[words], places[words], mask, np.diff(starts), label[own][first:last]))
        features, places, mask, counts, label = (np.concatenate(column) for column in zip(*parts))
        doc, moments = np.repeat(np.arange(len(counts)), counts), {}
        worst = features[:, :, 0].max(axis=1)
        for _ in range(max(EPOCHS, SHOWN_DOCUMENTS // len(counts))):
            order = np.lexsort((worst, doc))
            chosen = order[np.cumsum(counts) - 1]
            self.net.fit(features[chosen], places[chosen], mask[chosen], label.astype(np.float32), moments, rng)
            worst = np.concatenate([self.net.logits(self.net.inputs(features[k:k + 2048], places[k:k + 2048]),
                                                    mask[k:k + 2048]) for k in range(0, len(mask), 2048)])

    def logits(self, inputs: np.ndarray, words: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """One logit per window of ``words``, which point into the ``inputs`` of all words."""
        parts = [self.net.logits(inputs[words[k:k + 2048]], mask[k:k + 2048]) for k in range(0, len(words), 2048)]
        return np.concatenate([np.zeros(0, np.float32), *parts])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for every text; a null counts as an empty text."""
        out = [np.zeros(0)]
        for _, _, data, offsets in text_slices(texts):
            features, places, word = _described(self.odds, data, offsets)
            words, mask, first = _windows(word)
            logits = self.logits(self.net.inputs(features, places), words, mask)
            out.append(_sigmoid(np.maximum.reduceat(logits, first[:-1]).astype(np.float64)))
        return np.concatenate(out)


def is_held_out(doc_id: Column) -> Column:
    """Documents that never teach the model: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def trained_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents, the same one in every run."""
    known = labels.select(F.col("doc_id").alias("id"), "toxic").where("toxic in (0, 1)").dropDuplicates(["id"])
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.where((F.length("text") <= TRAIN_CHARACTERS) & ~is_held_out(F.col("id")))
    # Only ids are sorted; the texts of the chosen ones follow.
    chosen = docs.select("id").join(known, "id").distinct().orderBy(F.xxhash64("id"), "id").limit(TRAIN_DOCUMENTS)
    rows = docs.join(saved(chosen, "labelled"), "id").select("id", "text", "toxic").collect()
    rows = sorted(rows, key=lambda r: (r.id, r.text))
    return ToxicityModel([r.text for r in rows], [r.toxic for r in rows])


def scored(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``, from 0 to 1, over all windows of the whole text.

    All other columns stay as they are; one of that name is replaced.  A null or empty text
    gets the score of a window without words.  Each row is scored on its own, so repeated rows
    get equal scores, and an empty table gives none.
    """
    columns = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            values = pa.array(model.scores(batch[text_column]), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), values], [*columns, "toxicity"])

    schema = docs.select(*columns).schema.add("toxicity", "double")
    return docs.select(*columns).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the documents the model has not learned from marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = trained_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    out = scored(docs, model)
    return out.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                      (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
