"""Removes passages that repeat across documents or within one.

Windows of words are looked at level by level. A window can only repeat if its halves do, so the search
starts with short windows and goes on to twice the length only where a shorter one repeats. Of the short
windows inside a long one, the one with the smallest hash stands for it; that is the same one wherever the
long window occurs, so about a sixth of the short windows is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.membership import bitmap_of, may_hold, possible_rows, repeated_map
from ledgerline.llm.words import Words, windows, words_of
from ledgerline.session import stored


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _chosen(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of half the length, and for each window of `length` the smallest of those in it."""
    half = windows(hashes, length // 2)
    width = length - length // 2 + 1
    return half, _minima(half, width) if len(half) >= width else half[:0]


def _half_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every half-length window that stands for a window of `length` words."""
    half, smallest = _chosen(words.hashes(), length)
    ends = np.repeat(words.row[1:], words.counts())
    valid = np.arange(len(smallest)) + length <= ends[: len(smallest)]
    stands = np.zeros(len(half), bool)
    for step in range(length - length // 2 + 1):
        stands[step : step + len(smallest)] |= valid & (smallest == half[step : step + len(smallest)])
    at = np.flatnonzero(stands)
    return np.repeat(np.arange(words.last - words.first), words.counts())[at], half[at]


def _digest(parts: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(parts)).hexdigest()


def _word_bytes(words: Words) -> list[bytes]:
    data = words.data.tobytes()
    return [data[a:b] for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)]


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def _profiles(docs: DataFrame, length: int) -> DataFrame:
    """Number of words, digest of all words and half-length windows of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                parts, bounds, n = _word_bytes(words), words.row.tolist(), words.last - words.first
                digests = [_digest(parts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                columns = [batch.column(0).slice(words.first, n), pa.array(words.counts(), pa.int64()), pa.array(digests), _lists(*_half_windows(words, length), n)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "digest", "halves"])

    return docs.mapInArrow(run, "doc_id long, n_words long, digest string, halves array<long>")


def _long_windows(docs: DataFrame, length: int) -> DataFrame:
    """Hash and start of every window of `length` words that holds one of the document's repeated `halves`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, halves = batch.column(0).to_numpy(), batch.column(2)
            for words in words_of(batch.column(1)):
                hashes, found = words.hashes(), []
                for i in range(words.last - words.first):
                    own = hashes[words.row[i] : words.row[i + 1]]
                    repeated = halves[words.first + i].values.to_numpy().view(np.uint64)
                    start = np.flatnonzero(np.isin(_chosen(own, length)[1], repeated))
                    found.append((np.full(len(start), ids[words.first + i]), start.astype(np.int32), windows(own, length)[start].view(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "window"])

    return docs.select("doc_id", "text", "halves").mapInArrow(run, "doc_id long, start int, window long")


def _possibly_repeated(profiles: DataFrame, seen: Broadcast) -> DataFrame:
    """A row for each half window of a document, but for most of those that stand nowhere else."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column(1).flatten().to_numpy()
            keep = np.flatnonzero(may_hold(seen.value, halves))
            doc = np.repeat(batch.column(0).to_numpy(), np.diff(batch.column(1).offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(halves[keep])], ["doc_id", "half"])

    return profiles.select("doc_id", "halves").mapInArrow(run, "doc_id long, half long")


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """The texts without the words that the given windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for words in words_of(batch.column(1)):
                parts = _word_bytes(words)
                for i in range(words.last - words.first):
                    own = parts[words.row[i] : words.row[i + 1]]
                    change = np.zeros(len(own) + 1, np.int64)
                    starts = batch.column(2)[words.first + i].values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    removed.append(int((~keep).sum()))
                    kept.append(b" ".join([own[j] for j in np.flatnonzero(keep)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_removed", "kept"])

    return docs.select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a window of `length` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same document. Windows are judged on
    the given texts, not on what is left of them. `docs` needs a unique `doc_id` and a `text`; a
    null text has no words, other columns are dropped.

    Returns doc_id, n_words, n_removed, `kept` (the remaining words joined by one space, null where nothing
    was removed) and `kept_sha256` (its digest, or that of all words). Windows are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(_profiles(docs, length), "passages")
    # Of documents with the same words the first one alone takes part; from the others every word goes.
    long_enough = profiles.where(F.col("n_words") >= length)
    first = long_enough.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copied = first.where("copies > 1")
    copies = stored(long_enough.select("doc_id", "digest").join(copied, "digest").where("doc_id > first_id").select("doc_id", F.lit(True).alias("copy")), "passages")
    own = long_enough.join(copies, "doc_id", "left_anti").select("doc_id", "halves")
    halves = _possibly_repeated(own, repeated_map(own.select("halves")))
    repeated = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    candidates = stored(halves.join(repeated, "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves")), "passages")
    texts = possible_rows(docs, bitmap_of(candidates.select("doc_id"))).join(candidates, "doc_id")
    found = stored(_long_windows(texts, length), "passages")
    again = found.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(again.select("window", "first"), "window").where(F.struct("doc_id", "start") > F.col("first"))
    starts = stored(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "passages")
    cut = _cut(possible_rows(docs, bitmap_of(starts.select("doc_id"))).join(starts, "doc_id"), length)
    n_removed = F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed")
    kept = F.when(F.col("copy"), F.lit("")).otherwise(F.col("kept"))
    joined = profiles.select("doc_id", "n_words", "digest").join(copies, "doc_id", "left").join(cut, "doc_id", "left")
    return joined.select("doc_id", "n_words", n_removed, kept.alias("kept"), F.coalesce(F.sha2(kept, 256), "digest").alias("kept_sha256"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 words that stand earlier are removed."""
    return remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet")).drop("kept")
