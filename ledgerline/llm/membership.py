"""A bitmap of fixed size that tells which rows cannot be in another table.

Texts are by far the widest column here, and a join on their id would move all of them. The bitmap goes
to every executor and lets only texts through that may have a partner; a wrong guess costs traffic but no
result, so its size need not follow the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix

#: 2**25 bits, or 4 MB.
BITS = 25
#: Counts are merged by parts of 2**16 bits, so that a place within one takes two bytes.
_PART = 16


def places(*keys: np.ndarray) -> np.ndarray:
    """The bit of every key; a key may have several integer parts."""
    total = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        total = mix(total + key.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return total >> np.uint64(64 - BITS)


def bitmap_of(keys: DataFrame) -> Broadcast:
    """A broadcast array with a true element for every bit that a row of `keys` (integer columns) falls on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(places(*(c.to_numpy() for c in batch.columns))).astype(np.int64)
            word, bit = found >> 6, np.uint64(1) << (found & 63).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            bits = np.bitwise_or.reduceat(bit, first) if len(first) else bit
            yield pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(bits.view(np.int64))], ["word", "bits"])

    return _shared(keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")))


def _shared(found: DataFrame) -> Broadcast:
    """The words of a bitmap, gathered and sent to every executor."""
    rows = found.select("word", "bits").toArrow()
    words = np.zeros(1 << BITS - 6, np.int64)
    words[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return found.sparkSession.sparkContext.broadcast(words)


def repeated_map(lists: DataFrame) -> Broadcast:
    """As `bitmap_of`, for the values of an array column, but true only for bits that two or more values fall on.

    Every task sends at most four bytes for each of its distinct values, and never more than the map has bits.
    """
    low = (1 << _PART) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, 1 << BITS), bool)
        for batch in batches:
            found, n = np.unique(places(batch.column(0).flatten().to_numpy()), return_counts=True)
            twice[found[(n > 1) | once[found]]] = True
            once[found] = True
        for part in np.flatnonzero(once.reshape(-1, low + 1).any(1)):
            own = slice(part << _PART, part + 1 << _PART)
            marks = [np.flatnonzero(x[own]).astype(np.uint16).tobytes() for x in (once, twice)]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([m], pa.binary()) for m in marks)], ["part", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, *marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = parts.setdefault(part, np.zeros((2, low + 1), bool))
                new, again = (np.frombuffer(m, np.uint16) for m in marks)
                twice[again] = True
                twice[new[once[new]]] = True
                once[new] = True
        for part, (_, twice) in parts.items():
            bits = np.packbits(twice, bitorder="little").view(np.int64)
            some = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([pa.array(some + (part << _PART - 6)), pa.array(bits[some])], ["word", "bits"])

    counted = lists.mapInArrow(count, "part int, once binary, twice binary").repartition("part")
    return _shared(counted.mapInArrow(merge, "word long, bits long"))


def may_hold(words: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those the bitmap was made of."""
    place = places(*keys)
    return (words[(place >> np.uint64(6)).astype(np.int64)].view(np.uint64) >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def possible_rows(rows: DataFrame, bitmap: Broadcast, key: str = "doc_id") -> DataFrame:
    """The rows whose key may be in the bitmap."""
    place = rows.columns.index(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bitmap.value, batch.column(place).to_numpy())))

    return rows.mapInArrow(run, rows.schema)


def marked_rows(rows: DataFrame, others: DataFrame, key: str = "doc_id", marked: bool = True) -> DataFrame:
    """The rows whose key may be in `others`, or with `marked=False` all others, as `possible_rows` finds them.

    Spark joins with the bitmap itself. No row is sent to Python, so a task that also runs a Python function needs one process, not two.
    """
    place = lambda keys: F.shiftrightunsigned(F.xxhash64(keys), 64 - BITS)
    bits = F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")
    words = others.select(place(key).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(bits)
    own = place(rows[key])
    found = (F.shiftright(own, 6) == words["word"]) & (F.getbit(words["bits"], own.bitwiseAND(63).cast("int")) == 1)
    return rows.join(F.broadcast(words), found, "left_semi" if marked else "left_anti")
