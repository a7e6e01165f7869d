"""Mines hard negatives: vectors of another label that score almost as high for an anchor as one of its own label.

All vectors are indexed in a multiway tree: a node has several split points, and a vector goes to the nearest. Every
split point knows the distances from which to which the vectors below each of its siblings lie. A search asks for a
window of scores, which is a ring of distances around the anchor; a subtree goes unread if any split point shows that
its distances miss the ring. The leaves that remain are read whole, so results are exact.

The tree is learned from a bounded sample and has a fixed size. Its leaves grow with the data and are cut into blocks;
anchors travel to the blocks they need, in blocks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Split points of a node. The tree has two levels, so this number squared of leaves.
WAYS = 12
#: About how many vectors the tree and the first bounds of a search are learned from.
SAMPLE = 20_000
#: Vectors and anchors that one task compares.
BLOCK, ANCHORS = 16_384, 50_000
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Above this squared length, sums of products would no longer be exact.
LONGEST = 2.0**53

FOUND = "anchor_id long, place int, other_id long, score long"


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable rows with their vectors as whole numbers; the others are dropped."""
    for batch in batches:
        ids, labels, vectors, lengths = [], [], [], []
        for i, label, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            if i is None or label is None or not vector.is_valid or vector.values.null_count:
                continue
            own = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            with np.errstate(all="ignore"):
                length = float(own @ own)
            if length < LONGEST:  # neither for a component that is not finite
                ids.append(i)
                labels.append(label)
                vectors.append(own.astype(np.int32).tobytes())
                lengths.append(length)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(vectors, pa.binary()), pa.array(lengths, pa.float64())], ["vec_id", "label", "vector", "squared"])


def _matrix(vectors: list[bytes], size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * size, b"\0") for v in vectors), np.int32).reshape(len(vectors), size).astype(np.float64)


class Tree:
    """Split points on two levels, and the distances from each to the vectors below its siblings and itself.

    One more component gives all vectors the same length, and anchors get a zero there: the distance between an anchor
    and a vector then depends on their score alone.
    """

    def __init__(self, sample: np.ndarray, squared: float, seed: int = 7):
        self.size, self.squared = sample.shape[1], squared
        rng = np.random.default_rng(seed)
        points = self._lifted(sample)
        self.top = self._spread(points, rng)
        nearest = _distances(points, self.top).argmin(1)
        self.below = np.stack([self._spread(points[nearest == i], rng) if (nearest == i).any() else self.top for i in range(WAYS)])
        #: Least and greatest distance by node (the root, then its children), split point and subtree.
        self.least = np.full((WAYS + 1, WAYS, WAYS), np.inf)
        self.most = np.full((WAYS + 1, WAYS, WAYS), -np.inf)

    def _lifted(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([x, np.sqrt(np.maximum(self.squared - (x * x).sum(1), 0))[:, None]], 1)

    @staticmethod
    def _spread(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Split points far from one another: from a few times as many, each time the one farthest from those taken."""
        some = points[rng.choice(len(points), 4 * WAYS)]
        taken, apart = [0], _distances(some, some[:1])[:, 0]
        while len(taken) < WAYS:
            taken.append(int(apart.argmax()))
            apart = np.minimum(apart, _distances(some, some[taken[-1:]])[:, 0])
        return some[taken]

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The subtree on either level for every vector, and its distances to the split points there."""
        points = self._lifted(x)
        to_top = _distances(points, self.top)
        child = to_top.argmin(1)
        to_below = np.empty_like(to_top)
        for i in np.unique(child):
            to_below[child == i] = _distances(points[child == i], self.below[i])
        return child, to_below.argmin(1), to_top, to_below

    def leaves(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector with a score from `low` to `high` (a row for each window), anchor by anchor."""
        points = np.concatenate([anchors, np.zeros((len(anchors), 1))], 1)
        total = (anchors * anchors).sum(1) + self.squared
        slack = 1e-6 * np.sqrt(total) + 1e-3  # for rounded distances
        near = np.sqrt(np.maximum(total - 2 * high, 0)) - slack
        far = np.sqrt(np.maximum(total - 2 * low, 0)) + slack

        def may_hold(split: np.ndarray, node: int) -> np.ndarray:
            to_split = _distances(points, split)
            possible = np.zeros((len(anchors), WAYS), bool)
            for a, b in zip(near, far, strict=True):
                least = np.maximum(to_split - b[:, None], a[:, None] - to_split)
                meets = (self.least[node] <= (to_split + b[:, None])[:, :, None]) & (self.most[node] >= least[:, :, None])
                possible |= meets.all(1) & (a <= b)[:, None]
            return possible

        top = may_hold(self.top, 0)
        return np.concatenate([may_hold(self.below[i], i + 1) & top[:, i : i + 1] for i in range(WAYS)], 1)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * x @ points.T, 0))


def _best(score: np.ndarray, chosen: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the highest scores among those chosen; of equal ones, the first."""
    at = np.flatnonzero(chosen)
    if len(at) > most:
        own = score[at]
        limit = -np.partition(-own, most - 1)[most - 1]
        above, equal = at[own > limit], at[own == limit]
        at = np.sort(np.concatenate([above, equal[: most - len(above)]]))
    return at[np.argsort(-score[at], kind="stable")]


def _scores_in(score: np.ndarray, low: float, high: float) -> np.ndarray:
    return (score >= low) & (score <= high)


class Index:
    """All usable vectors by leaf and block, with the tree and the sample it was learned from."""

    def __init__(self, rows: DataFrame):
        whole = rows.select("vec_id", "label", "vector", "squared")
        longest = whole.agg(F.count("*"), F.max("squared"), F.max(F.length("vector"))).first()
        self.count, squared, self.size = longest[0], longest[1] or 0.0, (longest[2] or 0) // 4
        share = int(np.ceil(1_000_000 * min(1.0, SAMPLE / max(self.count, 1))))
        sample = whole.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("vec_id", "label", "vector").toArrow().sort_by("vec_id")
        self.sample = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"].to_pylist(), self.size)
        self.tree = Tree(self.sample[2] if len(sample) else np.zeros((1, self.size)), squared)
        self._measure(whole)
        placed = whole.mapInArrow(self._place, "vec_id long, label long, vector binary, leaf int").checkpoint()
        self.blocks = np.zeros(WAYS * WAYS, int)
        for leaf, n in placed.groupBy("leaf").count().collect():
            self.blocks[leaf] = -(-n // BLOCK)
        self.rows = placed

    def _measure(self, rows: DataFrame) -> None:
        """Widen the distances of the tree to those of all rows."""
        tree, size = self.tree, self.size

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            least, most = tree.least.copy(), tree.most.copy()
            for batch in batches:
                child, leaf, to_top, to_below = tree.place(_matrix(batch.column(0).to_pylist(), size))
                for i in range(WAYS):
                    np.minimum.at(least[0, i], child, to_top[:, i])
                    np.maximum.at(most[0, i], child, to_top[:, i])
                    np.minimum.at(least[:, i], (child + 1, leaf), to_below[:, i])
                    np.maximum.at(most[:, i], (child + 1, leaf), to_below[:, i])
            at = np.flatnonzero(most.ravel() >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(least.ravel()[at]), pa.array(most.ravel()[at])], ["at", "least", "most"])

        found = rows.select("vector").mapInArrow(measure, "at int, least double, most double").groupBy("at").agg(F.min("least"), F.max("most")).toArrow()
        at, least, most = (c.to_numpy() for c in found.columns)
        tree.least.ravel()[at], tree.most.ravel()[at] = least, most

    @property
    def _place(self):
        tree, size = self.tree, self.size

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                child, leaf, *_ = tree.place(_matrix(batch.column(2).to_pylist(), size))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array((child * WAYS + leaf).astype(np.int32))], ["vec_id", "label", "vector", "leaf"])

        return place

    def search(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """For each anchor and window, the `most` highest scores inside, of the anchor's label or of all others.

        `anchors` has anchor_id, label, vector and `windows`, an array of (low, high). Returns `FOUND`, where `place` is
        the window's; of equal scores the smaller vec_id goes first, and an anchor never finds itself.
        """
        size, tree, blocks = self.size, self.tree, self.blocks
        parts = max(1, -(-anchors.count() // ANCHORS))
        known = anchors.sparkSession.sparkContext.broadcast(self.sample)

        def fitting(label: int, own_id: int, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
            return (labels == label) & (ids != own_id) if same_label else labels != label

        def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Raise the lower ends of the windows by what the sample holds, then send each anchor to its leaves."""
            ids, labels, vectors = known.value
            for whole in batches:
                for first in range(0, whole.num_rows, 256):
                    batch = whole.slice(first, 256)
                    own = _matrix(batch.column(2).to_pylist(), size)
                    score = own @ vectors.T
                    windows = [[[w["low"], w["high"]] for w in row] for row in batch.column(3).to_pylist()]
                    for i, (own_id, label) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                        fits = fitting(label, own_id, ids, labels)
                        for window in windows[i]:
                            best = _best(score[i], fits & _scores_in(score[i], *window), most)
                            if len(best) == most:
                                window[0] = max(window[0], score[i][best[-1]])
                    width = max((len(w) for w in windows), default=0)
                    ends = np.array([w + [[np.inf, -np.inf]] * (width - len(w)) for w in windows]).reshape(len(own), width, 2)
                    # Scores cannot leave what the lengths allow.
                    reach = np.sqrt((own * own).sum(1) * tree.squared) + 1
                    row, leaf = np.nonzero(tree.leaves(own, np.maximum(ends[:, :, 0].T, -reach), np.minimum(ends[:, :, 1].T, reach)))
                    row, leaf = np.repeat(row, blocks[leaf]), np.repeat(leaf, blocks[leaf])
                    block = np.arange(len(leaf)) - np.searchsorted(row * len(blocks) + leaf, row * len(blocks) + leaf)
                    span = pa.array([[{"low": a, "high": b} for a, b in w] for w in windows], pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())])))
                    columns = [pa.array(leaf.astype(np.int32)), pa.array(block.astype(np.int32)), *(c.take(pa.array(row)) for c in [*batch.columns[:3], span])]
                    yield pa.RecordBatch.from_arrays(columns, ["leaf", "block", "anchor_id", "label", "vector", "windows"])

        def read(rows: pa.Table, anchors: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if rows.num_rows and anchors.num_rows:
                rows = rows.sort_by("vec_id")
                ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].to_pylist(), size)
                for first in range(0, anchors.num_rows, 64):
                    part = anchors.slice(first, 64)
                    score = _matrix(part["vector"].to_pylist(), size) @ x.T
                    for own, anchor, label, windows in zip(score, part["anchor_id"].to_pylist(), part["label"].to_pylist(), part["windows"].to_pylist(), strict=True):
                        fits = fitting(label, anchor, ids, labels)
                        for place, window in enumerate(windows):
                            best = _best(own, fits & _scores_in(own, window["low"], window["high"]), most)
                            found += zip([anchor] * len(best), [place] * len(best), ids[best].tolist(), own[best].astype(int).tolist(), strict=True)
            return pa.table([pa.array(c, t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["anchor_id", "place", "other_id", "score"])

        sent = anchors.select("anchor_id", "label", "vector", "windows").mapInArrow(travel, "leaf int, block int, anchor_id long, label long, vector binary, windows array<struct<low:double,high:double>>")
        sent = sent.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int"))
        number = F.element_at(F.array(*map(F.lit, self.blocks.tolist())), F.col("leaf") + 1)
        rows = self.rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), number).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        task = ["leaf", "block", "part"]
        found = rows.groupBy(task).cogroup(sent.groupBy(task)).applyInArrow(read, FOUND)
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score from `percent` of the positive up to it.

    `vectors` needs a unique long `vec_id`, an integer `label` and an array `embedding`; other columns are dropped.
    `is_anchor` is a condition on vec_id. The score of two vectors is the sum of products of their components, each times
    256 and rounded down. Positives are the other rows of the same label with the highest scores, negatives rows of
    another label; ties go to the smaller vec_id. Shorter vectors count as if they ended in zeros.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part, and neither do vectors
    with a squared length of 2**53 or more. Of anchors with the same id the one with the smallest label is taken.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(_whole, "vec_id long, label long, vector binary, squared double").checkpoint()
    index = Index(usable)
    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = usable.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(first).select("anchor_id", "first.*").checkpoint()
    window = lambda low, high: F.struct(F.lit(low).cast("double").alias("low"), F.lit(high).cast("double").alias("high"))
    best = index.search(anchors.withColumn("windows", F.array(window(float("-inf"), float("inf")))), True, positives).checkpoint()
    # A percentage of a positive score, rounded up to whole numbers; a negative score has no window below it.
    low = F.expr(f"(score * {percent} + 99) DIV 100")
    asked = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score", low.alias("low")))).alias("own"))
    windows = F.transform("own", lambda p: F.struct(p.low.cast("double").alias("low"), p.score.cast("double").alias("high")))
    found = index.search(anchors.join(asked.select("anchor_id", windows.alias("windows")), "anchor_id"), False, negatives)
    pairs = best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

