"""Removes lines that are nearly the same as an earlier line, by an exact set-similarity join.

A line is the set of its words, and its words are ordered by how rare they are in the whole corpus. Two
similar lines share one of their rarest words, or else two words that follow one another in both of them: there
are too few differences to part all the words they share. So rare words and neighbouring common words are the
join keys, and few unrelated lines have one in common. Length and a 96-bit parity map of the set rule out nearly
all other pairs before the full sets are compared.

There are several keys to a line, so they travel in packed arrays, many keys to a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.membership import bitmap_of, marked_rows, may_hold
from ledgerline.llm.words import Words, mix, words_of
from ledgerline.session import rows_at_once, stored

#: Words are counted in as many buckets. Any fixed order gives right results; a finer one is faster.
COUNT_BITS = 22
#: From how many occurrences (as a power of two) a word is a key only together with its neighbour.
COMMON = 6
#: Keys are dealt into as many buckets, each of which is handled at once.
BUCKETS = 1024
#: Documents whose keys are held at once; more would save a few copies of lines, but take more memory.
DOCUMENTS = 3_000
#: Rows that are sent to Python at once. They hold whole texts, or packed keys of about the same size.
ROWS = 1_000
#: Lines of a posting list that are compared with one another directly.
SHORT_LIST = 24
#: Lines of a posting list that are compared in one task; longer lists are cut into blocks.
BLOCK = 10_000
#: What lines are compared by; `asked` is 1 for a line whose partners are looked for, 2 if all are, 0 for a mere partner.
COMPARED = ["doc_id", "line", "size", "parity1", "parity2", "asked"]
#: One key of a line. Lines with the same set have the same `tag`.
_KEY = np.dtype([("key", "<u4"), ("tag", "<u4"), ("parity1", "<i8"), ("parity2", "<u4"), ("size", "<i4"), ("doc_id", "<i8"), ("line", "<i4")])
#: A line by two hashes of its whole set.
_WHOLE = np.dtype([("total", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("line", "<i4")])
#: How often a word was seen.
_COUNT = np.dtype([("place", "<u2"), ("n", "<i8")])
#: What the lines of a bucket lead to: a copy of an earlier line (only its place), a pair to compare, or a line of a long posting list (with its `key`).
_MET = "key long, doc_id long, line long, size long, parity1 long, parity2 long, other_doc long, other_line long, more boolean"


def _pack(rows: np.ndarray) -> bytes:
    """Records as bytes, all first bytes first: equal bytes stand together and compress well."""
    return rows.view(np.uint8).reshape(len(rows), rows.itemsize).T.tobytes()


def _unpack(parts: pa.Array, kind: np.dtype) -> np.ndarray:
    found = [np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T for x in parts if len(x.as_buffer())]
    return np.ascontiguousarray(np.concatenate(found)).view(kind).ravel() if found else np.zeros(0, kind)


def _records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    rows = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns, strict=True):
        rows[name] = column
    return rows


def _same_as_last(rows: np.ndarray, *names: str) -> np.ndarray:
    """Whether each record has the same values as the one before it."""
    same = np.zeros(len(rows), bool)
    same[1:] = np.logical_and.reduce([rows[name][1:] == rows[name][:-1] for name in names])
    return same


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a whole task by bucket, counted in an array of 32 MB and sent in 64 parts."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for words in words_of(batch.column(0)):
            np.add.at(counts, (words.lower_hashes() >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
    for part, own in enumerate(counts.reshape(64, -1)):
        if len(found := np.flatnonzero(own)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([_pack(_records(_COUNT, found, own[found]))])], ["part", "counts"])


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, part in enumerate(batch.column(0).to_pylist()):
            rows = _unpack(batch.column(1)[i : i + 1], _COUNT)
            totals.setdefault(part, np.zeros(1 << COUNT_BITS - 6, np.int64))[rows["place"]] += rows["n"]
    for part, n in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.ceil(np.log2(np.maximum(n, 1))).astype(np.uint8).tobytes()])], ["part", "levels"])


def word_levels(docs: DataFrame) -> np.ndarray:
    """For each hash bucket, the binary logarithm of its number of words, rounded up; 4 MB for any corpus."""
    counts = docs.select("text").mapInArrow(_counts, "part int, counts binary").repartition("part")
    levels = np.zeros((64, 1 << COUNT_BITS - 6), np.uint8)
    for part, own in zip(*(c.to_pylist() for c in counts.mapInArrow(_levels, "part int, levels binary").toArrow().columns), strict=True):
        levels[part] = np.frombuffer(own, np.uint8)
    return levels.ravel()


def _line_sets(words: Words, levels: np.ndarray, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Row and number of every line with words, or of those `chosen`; the bounds, levels and hashes of its distinct words, rarest first."""
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    row = words.rows()
    number = breaks[words.start] - breaks[words.bounds[:-1]][row]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(new)
    line = np.cumsum(new) - 1
    hashes = words.lower_hashes()
    if chosen is not None:
        some = chosen(row[first], number[first])
        own = some[line]
        first, line, hashes = first[some], (np.cumsum(some) - 1)[line[own]], hashes[own]
    line = line.astype(np.uint64)
    level = levels[hashes >> np.uint64(64 - COUNT_BITS)]
    order = np.lexsort((hashes, level, line)) if len(first) >= 1 << 24 else np.argsort(line << np.uint64(40) | level.astype(np.uint64) << np.uint64(34) | hashes >> np.uint64(30))
    line, level, hashes = line[order], level[order], hashes[order]
    distinct = np.ones(len(line), bool)
    distinct[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    line, level, hashes = line[distinct], level[distinct], hashes[distinct]
    return row[first], number[first], np.searchsorted(line, np.arange(len(first) + 1, dtype=np.uint64)), level, hashes


def _keys(size: np.ndarray, begin: np.ndarray, level: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of lines, and the line of each.

    Say a line lacks x words of a similar one's set and has y others. Then 100 x + percent y is at most (100 - percent) times its size,
    which bounds x, and 2 x + y. The first word that both share has at most x words before it. If it is a common one, so are all
    that they share, and the rare ones are among the differences. The x + y differences part the shared words into x + y + 1 runs at
    most, so two of the first x + y + 2 are neighbours in both lines.
    """
    line = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(hashes)) - begin[line]
    spare = (100 - percent) * size
    lacking = spare // 100
    apart = 2 * lacking + (spare - 100 * lacking) // percent
    rare = np.add.reduceat((level < COMMON).astype(np.int64), begin)
    # A word counted once is in no other line; sets of fewer than four words only match equal ones.
    some = (size >= 4)[line]
    alone = np.flatnonzero(some & (level > 0) & (level < COMMON) & (place <= lacking[line]))
    first = np.flatnonzero(some & (level >= COMMON) & (place <= np.minimum(apart - rare, size - 2)[line]))
    return np.concatenate([hashes[alone], mix(hashes[first] * np.uint64(3) + hashes[first + 1] * np.uint64(5))]), np.concatenate([line[alone], line[first]])


def _describe(levels: Broadcast, percent: int):
    """The keys of all lines by bucket. Of equal lines in the same `DOCUMENTS` documents only the first has keys; the others are `copies`."""

    def lines_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids = batch.column(0).to_numpy()
        for words in words_of(batch.column(1)):
            if len(words.start):
                row, number, bounds, level, hashes = _line_sets(words, levels.value)
                begin, size = bounds[:-1], np.diff(bounds)
                slot = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(96) >> np.uint64(32)
                bit = np.uint64(1) << (slot & np.uint64(63))
                parity = [np.bitwise_xor.reduceat(np.where(slot >> np.uint64(6) == half, bit, np.uint64(0)), begin) for half in (0, 1)]
                total = np.add.reduceat(mix(hashes ^ np.uint64(1)), begin)
                check = mix(parity[0] + mix(parity[1] + size.astype(np.uint64)))
                keys, line = _keys(size, begin, level, hashes, percent)
                whole = _records(_WHOLE, total, check, ids[words.first + row], number)
                yield whole, _records(_KEY, keys & np.uint64(0xFFFFFFFF), (total >> np.uint64(32))[line], parity[0].view(np.int64)[line], parity[1][line], size[line], whole["doc_id"][line], number[line]), keys >> np.uint64(54), line

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, ...]]]:
        """The lines of `DOCUMENTS` documents each time; their texts are let go before."""
        parts, held = [], 0
        for batch in (whole.slice(i, DOCUMENTS) for whole in batches for i in range(0, whole.num_rows, DOCUMENTS)):
            if parts and held + batch.num_rows > DOCUMENTS:
                yield parts
                parts, held = [], 0
            parts += lines_of(batch)
            held += batch.num_rows
        if parts:
            yield parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in described(batches):
            wholes, keys, buckets, line = (np.concatenate(x) for x in zip(*parts, strict=True))
            line += np.repeat(np.cumsum([0, *(len(p[0]) for p in parts[:-1])]), [len(p[3]) for p in parts])
            parts.clear()
            first, copies = _first_and_copies(wholes)
            kept = np.zeros(len(wholes), bool)
            kept[first] = True
            wholes, copies = wholes[kept], wholes[copies]
            own = np.flatnonzero(kept[line])
            own = own[np.argsort(buckets[own].astype(np.uint16), kind="stable")]
            at = np.searchsorted(buckets[own], np.arange(BUCKETS + 1))
            home = (wholes["total"] >> np.uint64(54)).astype(np.uint16)
            order = np.argsort(home, kind="stable")
            wholes, whole_at = wholes[order], np.searchsorted(home[order], np.arange(BUCKETS + 1))
            some = np.flatnonzero((np.diff(at) > 0) | (np.diff(whole_at) > 0))
            packed = [[_pack(keys[own[at[i] : at[i + 1]]]) for i in some], [_pack(wholes[whole_at[i] : whole_at[i + 1]]) for i in some]]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(x, pa.binary()) for x in packed), pa.nulls(len(some), pa.binary())], ["bucket", "keys", "wholes", "copies"])
            for i in range(0, len(copies), 100_000):
                part = copies[i : i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([int(part["doc_id"][0]) % BUCKETS], pa.int32()), *(pa.array([x], pa.binary()) for x in (b"", b"", _pack(part)))], ["bucket", "keys", "wholes", "copies"])

    return run


def _first_and_copies(wholes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the first line of each set, and of the later ones that equal it."""
    order = np.lexsort((wholes["line"], wholes["doc_id"], wholes["check"], wholes["total"]))
    rows = wholes[order]
    first = np.flatnonzero(~_same_as_last(rows, "total", "check"))
    lead = rows[np.repeat(first, np.diff(np.append(first, len(rows))))]
    return order[first], order[(rows["doc_id"] != lead["doc_id"]) | (rows["line"] != lead["line"])]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys stands there more than once."""
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    return same[1:] | same[:-1]


def _meet(percent: int, block: int):
    """What the lines of each bucket lead to (see `_MET`); a posting list of more than `block` lines is only passed on."""
    compare = _compare(percent)

    def batch_of(n: int, **columns) -> pa.RecordBatch:
        names = [x.split()[0] for x in _MET.split(", ")]
        kinds = [pa.bool_() if x == "more" else pa.int64() for x in names]
        return pa.RecordBatch.from_arrays([pa.array(columns[x], kind) if x in columns else pa.nulls(n, kind) for x, kind in zip(names, kinds, strict=True)], names)

    def lists(bucket: int, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[np.argsort(rows["key"], kind="stable")]
        rows = rows[_repeated(rows["key"])]
        rows = rows[np.lexsort((rows["line"], rows["doc_id"], rows["tag"], rows["key"]))]
        rows = rows[~_same_as_last(rows, "key", "tag", "size", "parity1", "parity2")]
        rows = rows[_repeated(rows["key"])]
        if not len(rows):
            return
        rows = rows[np.lexsort((rows["line"], rows["doc_id"], rows["key"]))]
        first = np.flatnonzero(~_same_as_last(rows, "key"))
        length = np.diff(np.append(first, len(rows)))
        length = np.repeat(length, length)
        columns = lambda x: [x["key"].astype(np.int64) + (bucket << 32), *(x[c].astype(np.int64) for c in COMPARED[:-1])]
        if (length <= block).any():
            near = rows[length <= block]
            for found in compare([*columns(near), np.ones(len(near), np.int32)]):
                yield batch_of(found.num_rows, **dict(zip(found.schema.names, found.columns, strict=True)))
        if (length > min(SHORT_LIST, block)).any():
            long = columns(rows[length > min(SHORT_LIST, block)])
            yield batch_of(len(long[0]), **dict(zip(["key", *COMPARED[:-1]], long, strict=True)))

    def meet(bucket: int, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, wholes, copies = (_unpack(pa.chunked_array([b.column(i) for b in held]).drop_null(), kind) for i, kind in ((1, _KEY), (2, _WHOLE), (3, _WHOLE)))
        gone = np.concatenate([copies, wholes[_first_and_copies(wholes)[1]]])
        if len(gone):
            yield batch_of(len(gone), doc_id=gone["doc_id"], line=gone["line"].astype(np.int64))
        yield from lists(bucket, keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        now = -1
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if begin == end:
                    continue
                if held and buckets[begin] != now:
                    yield from meet(now, held)
                    held = []
                now = int(buckets[begin])
                held.append(batch.slice(begin, end - begin))
        if held:
            yield from meet(now, held)

    return run


def _compare(percent: int):
    """Candidates among the earlier lines with the same key.

    Rows come sorted by task (the lines of a key, or blocks of them), document and line. A line in a long list gets its three closest candidates, and
    `more` tells whether there are others; a line that is `asked` for again gets them all.
    """

    def close(size: np.ndarray, parity: list[np.ndarray], i, j) -> tuple[np.ndarray, np.ndarray]:
        apart = sum(np.bitwise_count((half[i] ^ half[j]).view(np.uint64)) for half in parity).astype(np.int32)
        fits = (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])) & ((100 + percent) * apart <= (100 - percent) * (size[i] + size[j]))
        return fits, apart

    def match(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, doc, line, size, *parity, asked = rows
        size = size.astype(np.int32)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        length = np.diff(np.append(first, len(key)))
        short = np.repeat(length <= SHORT_LIST, length)
        later, before, more = [], [], []
        for step in range(1, min(SHORT_LIST, int(length.max()))):
            at = np.flatnonzero((key[step:] == key[:-step]) & short[step:] & (asked[step:] > 0)) + step
            at = at[close(size, parity, at, at - step)[0] & ((doc[at] != doc[at - step]) | (line[at] != line[at - step]))]
            later.append(at)
            before.append(at - step)
            more.append(np.zeros(len(at), bool))
        for begin, n in zip(first[length > SHORT_LIST], length[length > SHORT_LIST], strict=True):
            for part in range(begin, begin + n, 64):
                i = np.arange(part, min(part + 64, begin + n))
                i = i[asked[i] > 0]
                fits, apart = close(size, parity, i[:, None], np.arange(begin, min(part + 64, begin + n))[None])
                fits &= np.arange(begin, begin + fits.shape[1]) < i[:, None]
                fits &= (doc[begin : begin + fits.shape[1]] != doc[i, None]) | (line[begin : begin + fits.shape[1]] != line[i, None])
                for x, own, distance in zip(i, fits, apart, strict=True):
                    found = np.flatnonzero(own)
                    some = len(found) > 3 and asked[x] == 1
                    if some:
                        found = found[np.argsort(distance[found], kind="stable")[:3]]
                    later.append(np.full(len(found), x))
                    before.append(found + begin)
                    more.append(np.full(len(found), some))
        if later:
            i, j = np.concatenate(later), np.concatenate(before)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[i], line[i], doc[j], line[j], np.concatenate(more))], ["doc_id", "line", "other_doc", "other_line", "more"])

    return match


def _earlier(percent: int):
    """Candidates by `_compare`, for rows that come in any number of batches."""
    match = _compare(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            rows += batch.num_rows
            if rows >= 200_000 and held[-1][0][-1] != held[0][0][0]:
                columns = [np.concatenate(c) for c in zip(*held, strict=True)]
                cut = int(np.flatnonzero(columns[0] != columns[0][-1])[-1]) + 1
                yield from match([c[:cut] for c in columns])
                held, rows = [[c[cut:] for c in columns]], len(columns[0]) - cut
        if rows:
            yield from match([np.concatenate(c) for c in zip(*held, strict=True)])

    return run


def _tasks(keys: DataFrame, crowds: DataFrame) -> DataFrame:
    """The rows to compare, by `task`; none holds more than about two blocks of lines.

    `keys` has a row for each key of each line, `crowds` the number of blocks of every key with several. Lines
    that are asked for the first time meet their own block, which is enough where most lines of a key are
    alike. Those that are asked for again meet every block.
    """
    block = lambda blocks: F.pmod(F.xxhash64("doc_id", "line"), blocks)
    columns = ["task", *COMPARED]
    rows = keys.join(F.broadcast(crowds), "key", "left").withColumn("block", F.when(F.col("blocks").isNotNull(), block("blocks")))
    again = rows.where("blocks IS NOT NULL AND asked = 2")
    groups = again.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("groups"))
    task = F.xxhash64("key", "block", "group")
    once = rows.where("blocks IS NULL OR asked = 1").withColumn("task", F.xxhash64("key", "block")).select(columns)
    asked = again.join(F.broadcast(groups), "key").withColumn("group", block("groups")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    others = rows.where("blocks IS NOT NULL AND asked != 1").join(F.broadcast(groups), "key").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    return once.union(asked.withColumn("task", task).select(columns)).union(others.withColumn("asked", F.lit(0)).withColumn("task", task).select(columns))


def _word_sets(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The word sets of the given lines, and of a few others: no text is moved to find them."""
    texts, bitmap = bitmap_of(lines.select("doc_id")), bitmap_of(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.zeros(1 << COUNT_BITS, np.uint8)
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(texts.value, batch.column(0).to_numpy())))
            ids = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                if len(words.start):
                    doc = ids[words.first : words.last]
                    row, number, bounds, _, hashes = _line_sets(words, levels, lambda row, number, doc=doc: may_hold(bitmap.value, doc[row], number))
                    sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(number), sets], ["doc_id", "line", "words"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, line long, words array<long>")


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The lines with an earlier line that is similar by the full word sets."""
    both = pairs.join(sets, ["doc_id", "line"]).join(sets.toDF("other_doc", "other_line", "other_words"), ["other_doc", "other_line"])
    shared = F.size(F.array_intersect("words", "other_words"))
    return both.where(100 * shared >= percent * (F.size("words") + F.size("other_words") - shared)).select("doc_id", "line").distinct()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every line (doc_id, line number from 0) whose word set is similar to that of any earlier line.

    Similar means a Jaccard similarity of `percent` or more. Earlier means in a document with a smaller doc_id,
    or before in the same one, whether or not that line is itself removed. Lines without words never match.
    Raises ValueError for a `percent` of 75 or less.
    """
    if not 75 < percent <= 100:
        raise ValueError("percent must be above 75 and at most 100: the join keys would miss less similar lines")
    with rows_at_once(docs.sparkSession, ROWS):
        levels = docs.sparkSession.sparkContext.broadcast(word_levels(docs))
        keys = docs.select("doc_id", "text").mapInArrow(_describe(levels, percent), "bucket int, keys binary, wholes binary, copies binary")
        met = stored(keys.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_meet(percent, BLOCK), _MET), "lines")
    equal = met.where("key IS NULL AND other_doc IS NULL").select("doc_id", "line")
    pairs = met.where("other_doc IS NOT NULL").select("doc_id", "line", "other_doc", "other_line", "more")
    lists = met.where("key IS NOT NULL").withColumn("asked", F.lit(1)).select("key", *COMPARED)
    crowds = lists.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).alias("blocks")).checkpoint()
    crowded = lists.join(F.broadcast(crowds), "key", "left_semi")
    any_crowds = not crowds.isEmpty()

    def candidates(rows: DataFrame) -> DataFrame:
        rows = _tasks(rows, crowds) if any_crowds else rows.withColumnRenamed("key", "task")
        return rows.repartition("task").sortWithinPartitions("task", "doc_id", "line").mapInArrow(_earlier(percent), "doc_id long, line long, other_doc long, other_line long, more boolean")

    if any_crowds:
        pairs = pairs.union(candidates(crowded))
    pairs = stored(pairs.groupBy("doc_id", "line", "other_doc", "other_line").agg(F.max("more").alias("more")), "lines")
    compared = pairs.select("doc_id", "line").union(pairs.select("other_doc", "other_line")).union(lists.select("doc_id", "line"))
    sets = _word_sets(docs, compared)
    with rows_at_once(docs.sparkSession, ROWS):
        sets = stored(sets, "lines")
    similar = stored(_confirmed(sets, pairs, percent), "lines")
    open_lines = pairs.where("more").select("doc_id", "line").union(crowded.select("doc_id", "line")).distinct().join(similar, ["doc_id", "line"], "left_anti").checkpoint()
    if not open_lines.isEmpty():
        asked = lists.drop("asked").join(open_lines.withColumn("again", F.lit(2)), ["doc_id", "line"], "left").withColumn("asked", F.coalesce("again", F.lit(0)))
        own = asked.where("asked = 2").select("key").distinct()
        again = candidates(asked.join(own, "key", "left_semi").select("key", *COMPARED)).drop("more").distinct()
        similar = similar.union(_confirmed(sets, again.join(pairs, again.columns, "left_anti"), percent))
    return equal.union(similar)


def _without_lines(text: str, lines: np.ndarray) -> str:
    own = text.split("\n")
    keep = np.ones(len(own), bool)
    keep[lines] = False
    return "\n".join(line for line, kept in zip(own, keep, strict=True) if kept)


def remove_repeated_lines(docs: DataFrame, percent: int = 80, removed: str = "n_removed") -> DataFrame:
    """Drop from every text the lines that are similar to an earlier line (see `repeated_lines`).

    `docs` needs a unique long `doc_id` and a `text`; all columns stay. The column `removed` is added, the number of lines
    dropped; raises ValueError if `docs` has it already. A text whose lines all go becomes empty; null texts stay null.
    """
    if removed in docs.columns:
        raise ValueError(f"the documents already have a column {removed}; name another one for the number of lines removed")
    gone = stored(repeated_lines(docs.select("doc_id", "text"), percent).groupBy("doc_id").agg(F.collect_list("line").alias(removed)), "lines")

    @F.arrow_udf(docs.schema["text"].dataType)
    def cut(texts: pa.Array, lines: pa.Array) -> pa.Array:
        return pa.array([_without_lines(t.as_py(), x.values.to_numpy()) if x.is_valid else t.as_py() for t, x in zip(texts, lines, strict=True)], texts.type)

    # Else a condition on the new text would have it cut twice, by two Python processes for each task.
    cut = cut.asNondeterministic()
    joined = marked_rows(docs, gone).join(gone, "doc_id", "left").select(*docs.columns, removed)
    changed = joined.withColumn("text", cut("text", removed)).withColumn(removed, F.when(F.col(removed).isNull(), 0).otherwise(F.size(removed)))
    return marked_rows(docs, gone, marked=False).withColumn(removed, F.lit(0)).union(changed)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier line of the corpus."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_removed", "text")
