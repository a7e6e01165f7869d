"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets one signature. Several orders of its values give several sort keys; sorted by each of
them, similar documents stand next to each other, and the longer the common beginning of two keys, the more
alike they are. How deep a key has to be read thus follows from how crowded its region is. Neighbours whose
signatures agree well enough are candidates; groups of candidates are then compared on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.membership import marked_rows
from ledgerline.llm.words import mix, windows, words_of

#: Values in a signature, of 16 bits each.
VALUES = 32
#: Sort orders, and signature values in each key.
ORDERS, KEY = 12, 8
#: A neighbour's key must begin with as many equal values.
LEAST_COMMON = 3
#: Neighbours before each document that are looked at in every order.
REACH = 8
#: Equal signature values that a candidate needs. At a similarity of 0.8 one pair in 10,000 has fewer.
LEAST_EQUAL = 15
#: Documents compared at once.
BLOCK = 256

_SEEDS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:VALUES] | np.uint64(1), _SEEDS[VALUES:]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text's word hashes, sorted; a shorter text is one shingle."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signature(own: np.ndarray) -> np.ndarray:
    """For each hash function, 16 bits of the smallest value over a set."""
    smallest = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(own), 4096):
        smallest = np.minimum(smallest, (own[at : at + 4096, None] * _FACTORS + _SHIFTS).min(0))
    return (mix(smallest) >> np.uint64(48)).astype(np.uint16)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Set size, two sums that tell sets apart, and the signature of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                hashes, n = words.hashes(lower=True), words.last - words.first
                sets = [shingles(hashes[a:b], size) for a, b in zip(words.row, words.row[1:], strict=False)]
                sums = [[int(mix(s ^ seed).sum().view(np.int64)) for s in sets] for seed in _SEEDS[:2]]
                columns = [batch.column(0).slice(words.first, n), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(s, pa.int64()) for s in sums)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([signature(s).tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "sum1", "sum2", "signature"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, sum1 long, sum2 long, signature binary")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and order, with the values that the order reads first as the key."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, VALUES)
        for order in range(ORDERS):
            chosen = np.random.default_rng(order).permutation(VALUES)[:KEY]
            keys = [row.tobytes() for row in values[:, chosen]]
            yield pa.RecordBatch.from_arrays([pa.array([order] * len(keys), pa.int32()), pa.array(keys, pa.binary()), batch.column(0), batch.column(1)], ["sort_order", "key", "doc_id", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links between documents that stand close together in sorted rows."""
    last = None
    for batch in batches:
        order = batch.column(0).to_numpy()
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, KEY)
        ids = batch.column(2).to_numpy()
        values = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint16).reshape(-1, VALUES)
        if last is not None:
            order, keys, ids, values = (np.concatenate(pair) for pair in zip(last, (order, keys, ids, values), strict=True))
        a, b = [], []
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            near = (order[step:] == order[:-step]) & (keys[step:, :LEAST_COMMON] == keys[:-step, :LEAST_COMMON]).all(1)
            at = np.flatnonzero(near)
            at = at[(values[at + step] == values[at]).sum(1) >= LEAST_EQUAL]
            a.append(ids[at])
            b.append(ids[at + step])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
        last = tuple(x[-REACH:] for x in (order, keys, ids, values))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Full shingle sets, with all other columns."""
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                hashes, n = words.hashes(lower=True), words.last - words.first
                own = [shingles(hashes[a:b], size).tobytes() for a, b in zip(words.row, words.row[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(words.first, n) for c in names] + [pa.array(own, pa.binary())], [*names, "shingles"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{fields}, shingles binary")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Rows with the same `task`, gathered from sorted batches."""
    held: dict[str, list] = {}
    for batch in batches:
        tasks = batch.column("task").to_pylist()
        rows = batch.to_pydict()
        begin = 0
        for i in range(1, len(tasks) + 1):
            if i == len(tasks) or tasks[i] != tasks[begin]:
                part = {name: column[begin:i] for name, column in rows.items()}
                if held and held["task"][0] == tasks[begin]:
                    held = {name: held[name] + part[name] for name in part}
                else:
                    if held:
                        yield held
                    held = part
                begin = i
    if held:
        yield held


def _compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each task, confirmed on full sets; documents already connected are not compared again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            values = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, VALUES)
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
            pivot, links = np.array(rows["pivot"]), []
            for i in np.argsort(~pivot, kind="stable"):
                if not pivot[i]:
                    break
                equal = (values == values[i]).sum(1)
                fits = np.flatnonzero((equal >= LEAST_EQUAL) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
                for j in fits[np.argsort(-equal[fits], kind="stable")]:
                    if group[j] != group[i]:
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                            links.append((rows["doc_id"][i], rows["doc_id"][j]))
                            group[group == group[j]] = group[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    return run


def _confirmed(tasks: DataFrame, percent: int) -> DataFrame:
    """`tasks`: task, pivot, doc_id, signature, shingles. Pivots are compared with every row of their task."""
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `size`-word shingles have a Jaccard similarity of `percent` or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer
    words is one shingle; null texts and texts without words are linked with nothing. `docs` needs a unique
    long `doc_id` and a `text`; other columns are dropped.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and `kept` (whether
    that is the document itself). Equal sets are collapsed first. Crowded candidate groups are cut into
    blocks: each block is compared with the group's first one, and only documents that this leaves
    unconnected are compared with all others.
    """
    docs = docs.select("doc_id", "text")
    profiles = _profiles(docs, size).checkpoint()
    same = ["n_shingles", "sum1", "sum2"]
    classes = profiles.where("n_shingles > 0").groupBy(same).agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(*same, "first.*").checkpoint()
    keys = classes.select("doc_id", "signature").mapInArrow(_keys, "sort_order int, key binary, doc_id long, signature binary")
    near = keys.repartitionByRange("sort_order", "key", "doc_id").sortWithinPartitions("sort_order", "key", "doc_id").mapInArrow(_neighbours, "a long, b long")
    groups = connected_components(near).withColumnsRenamed({"node": "doc_id", "component": "candidates"})
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    sizes = groups.groupBy("candidates").agg(F.count("*").alias("members")).select("candidates", blocks.alias("blocks"))
    members = groups.join(sizes, "candidates").join(classes.select("doc_id", "signature"), "doc_id")
    block = F.when(F.col("doc_id") == F.col("candidates"), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "blocks")).cast("int")
    members = members.withColumn("block", block).checkpoint()
    texts = marked_rows(docs, members)
    members = _sets(members.join(texts, "doc_id"), size).checkpoint()

    # Every block with the first one.
    first = F.when((F.col("block") == 0), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    task = F.struct("candidates", F.col("at").alias("x"), F.lit(0).alias("y"))
    columns = ["task", "pivot", "doc_id", "signature", "shingles"]
    links = _confirmed(members.withColumn("at", F.explode(first)).withColumn("task", task).withColumn("pivot", F.lit(True)).select(columns), percent).checkpoint()

    # In groups of several blocks, whatever is not connected with the largest part is compared with all.
    found = connected_components(links)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        found = found.checkpoint()
        parts = large.drop("shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
        largest = parts.groupBy("candidates", "part").count().groupBy("candidates").agg(F.max(F.struct("count", "part")).alias("most")).select("candidates", F.col("most.part").alias("largest"))
        outside = parts.join(largest, "candidates").where("part != largest").select("doc_id", "candidates")
        count = outside.groupBy("candidates").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("outsides"))
        outside = large.join(outside.select("doc_id"), "doc_id").join(count, "candidates").withColumn("y", F.pmod(F.xxhash64("doc_id"), "outsides").cast("int"))
        asked = outside.withColumn("x", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("pivot", F.lit(True))
        others = large.join(count, "candidates").withColumn("y", F.explode(F.sequence(F.lit(0), F.col("outsides") - 1))).withColumn("x", F.col("block")).withColumn("pivot", F.lit(False))
        task = F.struct("candidates", "x", "y")
        more = _confirmed(asked.withColumn("task", task).select(columns).union(others.withColumn("task", task).select(columns)), percent)
        found = connected_components(found.toDF("a", "b").union(more))

    classes = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return profiles.join(classes, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles and a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=4)
