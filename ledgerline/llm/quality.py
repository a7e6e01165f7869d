"""Document quality from random-indexing word vectors and a two-layer network.

Every word has a sparse random index vector. A word's context vector adds up the index vectors of the words
around it, so words used alike lie close together. A document is the mean of its words' context
vectors, with how often a word stands in its own context, how strongly words repeat and how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.nets import Adam, log_loss, sigmoid
from ledgerline.llm.sampling import fold, labelled_texts
from ledgerline.llm.words import KINDS, Words, mix, words_of

BUCKET_BITS = 16
SIZE, NONZERO, HIDDEN = 32, 4, 24
#: Pooled values besides the mean context vector.
EXTRA = 4
#: A text is good from this score on.
CUT = 0.3


def index_vectors() -> np.ndarray:
    """Sparse random vectors of ones and minus ones, by hash bucket."""
    buckets = np.arange(1 << BUCKET_BITS, dtype=np.uint64)
    out = np.zeros((len(buckets), SIZE), np.float32)
    for i in range(NONZERO):
        drawn = mix(buckets * np.uint64(NONZERO) + np.uint64(i + 1))
        out[buckets, drawn % np.uint64(SIZE)] += np.where(drawn >> np.uint64(63), 1, -1)
    return out


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes(lower=True) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def add_contexts(out: np.ndarray, texts: list[np.ndarray], index: np.ndarray, reach: int = 2) -> None:
    """Add to each word's row the index vectors of up to `reach` neighbours on either side."""
    for at in range(0, len(texts), 200):
        gap = np.full(reach, -1)
        words = np.concatenate([np.append(t, gap) for t in texts[at : at + 200]])
        for step in range(1, reach + 1):
            left, right = words[:-step], words[step:]
            both = (left >= 0) & (right >= 0)
            for word, other in ((left[both], right[both]), (right[both], left[both])):
                pairs, times = np.unique(word << BUCKET_BITS | other, return_counts=True)
                word, added = pairs >> BUCKET_BITS, index[pairs & (1 << BUCKET_BITS) - 1] * times[:, None]
                begin = np.flatnonzero(np.diff(word, prepend=-1))
                if len(begin):
                    out[word[begin]] += np.add.reduceat(added, begin)


def context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The context vector of every hash bucket over all texts, scaled to length 1; 8 MB for any corpus."""
    names = [f"v{i}" for i in range(SIZE)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors()
        total = np.zeros(index.shape, np.float64)
        for batch in batches:
            for words in words_of(batch.column(0), KINDS):
                add_contexts(total, np.split(_buckets(words), words.row[1:-1]), index)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].astype(np.int64).T)], ["bucket", *names])

    sums = docs.select(text).mapInArrow(add, ", ".join(f"{name} long" for name in ["bucket", *names])).groupBy("bucket").agg(*(F.sum(name) for name in names))
    bucket, *columns = (c.to_numpy() for c in sums.toArrow().columns)
    out = np.zeros((1 << BUCKET_BITS, SIZE))
    out[bucket] = np.stack(columns, 1)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityNet:
    index: np.ndarray
    context: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0
    #: Added to the logit: the fitted sample holds the labels in other shares than the labelled rows.
    shift: float = 0.0

    def pooled(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Mean context vector, length of the mean index vector, logarithm of the number of words, and the
        shares of words that equal the word before or the one before that."""
        out = np.zeros((len(counts), SIZE + EXTRA), np.float32)
        full = np.flatnonzero(counts)
        if len(full):
            begin = (np.cumsum(counts) - counts)[full]
            n = counts[full][:, None]
            out[full, :SIZE] = np.add.reduceat(self.context[buckets], begin) / n
            out[full, SIZE] = np.linalg.norm(np.add.reduceat(self.index[buckets], begin) / n, axis=1)
            out[full, SIZE + 1] = np.log1p(n[:, 0])
            place = np.arange(len(buckets)) - np.repeat(begin, counts[full])
            for step in (1, 2):
                same = (buckets == np.roll(buckets, step)) & (place >= step)
                out[full, SIZE + 1 + step] = np.add.reduceat(same.astype(np.float32), begin) / n[:, 0]
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((pooled - self.centre) / self.spread @ a + b) @ c + d[0]

    def scores(self, words: Words) -> np.ndarray:
        return sigmoid(self.logits(self.pooled(_buckets(words), words.counts())) / self.temperature + self.shift)


def fit(texts: list[str], labels: np.ndarray, prior: float, epochs: int = 60, seed: int = 11, context: np.ndarray | None = None) -> QualityNet:
    """Train on texts with labels 0 and 1; `prior` is the share of label 1 among all labelled rows.

    `context` holds the corpus's context vectors; without it, words count for nothing but length and repetition.

    Every fourth text is kept back to choose the temperature with the least log loss. With a single label
    (or no rows at all) every text scores the prior.
    """
    rng = np.random.default_rng(seed)
    buckets = [_buckets(w) for text in texts for w in words_of(pa.array([text]), KINDS)]
    tuning = np.arange(len(texts)) % 4 == 3
    index = index_vectors()
    context = np.zeros(index.shape, np.float32) if context is None else context
    scale = np.sqrt(1 / SIZE)
    weights = [rng.normal(0, scale, (SIZE + EXTRA, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, scale, HIDDEN), np.zeros(1)]
    net = QualityNet(index, context, np.zeros(SIZE + EXTRA), np.ones(SIZE + EXTRA), weights)
    totals = np.bincount(labels, minlength=2)
    bounded = min(max(prior, 1e-3), 1 - 1e-3)
    net.shift = float(np.log(bounded / (1 - bounded)))
    if not totals.all() or len(texts) < 8:
        weights[2][:] = 0
        return net
    x = np.concatenate([net.pooled(b, np.array([len(b)])) for b in buckets])
    net.centre, net.spread = x[~tuning].mean(0), x[~tuning].std(0) + 1e-6
    balance = np.where(labels == 1, 0.5 / totals[1], 0.5 / totals[0])
    z, adam, train = (x - net.centre) / net.spread, Adam(weights, 0.005), np.flatnonzero(~tuning)
    for _ in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), 64):
            chosen = train[at : at + 64]
            hidden = np.tanh(z[chosen] @ weights[0] + weights[1])
            error = (sigmoid(hidden @ weights[2] + weights[3]) - labels[chosen]) * balance[chosen] * len(texts) / len(chosen)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            adam.step([z[chosen].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)])
    held = net.logits(x[tuning])
    net.temperature = min(np.geomspace(0.3, 10, 60), key=lambda t: log_loss(held / t, labels[tuning], balance[tuning]))
    return net


def score(docs: DataFrame, net: QualityNet, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the id column, `score` (0 to 1) and `predicted` (1 from `CUT` on).

    Null and empty texts are scored as texts without words. Repeated rows each get their score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([net.scores(words) for words in words_of(batch.column(1), KINDS)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= CUT).astype(np.int32))], [id_column, "score", "predicted"])

    return docs.select(id_column, text).mapInArrow(run, f"{docs.schema[id_column].simpleString().replace(':', ' ', 1)}, score double, predicted int")


def document_quality(spark: SparkSession, root: str, per_label: int = 1500) -> DataFrame:
    """Quality of every document; `held_out` marks the fifth of the documents whose labels were not used.

    Word vectors come from all documents. The network is fitted on at most `per_label` texts of each label, chosen
    by a hash of doc_id.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold("doc_id", 5) != 0)
    net = fit(*labelled_texts(docs, labels, "quality", per_label), context=context_vectors(docs))
    return score(docs, net).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
