"""Toxicity scores from a convolutional network over hashed words.

A word's vector is the sum of the vectors of its hash and of the hashes of its first four and six bytes,
so that unseen forms of a known stem still count. Filters one, two and three words wide slide over the
whole text; the strongest response of each decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.nets import ConvNet, best_cut, logit, sigmoid
from ledgerline.llm.sampling import fold, labelled_texts
from ledgerline.llm.words import LETTERS, Words, words_of

BUCKET_BITS = 22
WIDTHS = (1, 2, 3)
SIZE, FILTERS = 8, 8
#: A text is toxic from this score on.
CUT = 0.7
#: Frequent function words. They tell the language group whose threshold a text gets.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with on as are this by be from at or an have not",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "le la les et des est une du que qui dans pour au sur pas par plus ce avec sont",
    "es": "el los las que y del se por con una su para es al lo como más pero sus un",
}


def _language_table() -> np.ndarray:
    """Language numbers (from 1) of the function words, by the top 16 bits of their hashes."""
    table = np.zeros(1 << 16, np.uint8)
    for i, words in enumerate(FUNCTION_WORDS.values(), 1):
        for found in words_of(pa.array([words]), LETTERS):
            table[found.hashes(lower=True) >> np.uint64(48)] = i
    return table


def _features(words: Words) -> np.ndarray:
    """Three hash buckets for each word: the whole word and two beginnings."""
    return np.stack([words.hashes(True, prefix) >> np.uint64(64 - BUCKET_BITS) for prefix in (None, 4, 6)], 1).astype(np.int32)


@dataclass
class ToxicityNet:
    #: The id of each hash bucket in `net`; id 0 stands for all words without a link to the labels.
    ids: np.ndarray
    net: ConvNet
    #: Raw cuts by language number; number 0 serves texts without function words.
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))
    languages: np.ndarray = field(default_factory=_language_table)

    def raw(self, words: Words) -> np.ndarray:
        return self.net.logits(self.ids[_features(words)], words.counts())

    def language(self, words: Words) -> np.ndarray:
        """The language number whose function words are most frequent in each text, 0 if there are none."""
        found = self.languages[words.hashes(True) >> np.uint64(48)]
        size = len(FUNCTION_WORDS) + 1
        counts = np.bincount(words.rows() * size + found, minlength=(words.last - words.first) * size).reshape(-1, size)
        counts[:, 0] = 0
        return counts.argmax(1)

    def scores(self, words: Words) -> np.ndarray:
        return sigmoid(self.raw(words) - self.cuts[self.language(words)] + logit(CUT) + 1e-9)


def fit(texts: list[str], labels: np.ndarray, prior: float, epochs: int = 6, seed: int = 7) -> ToxicityNet:
    """Train on texts with labels 0 and 1; `prior` is the share of label 1 among all labelled rows.

    Every fourth text only sets the cuts: one for each language group with at least ten such texts of
    either label, and one for all others. With a single label, every text scores below the cut.
    """
    rng = np.random.default_rng(seed)
    words = [w for text in texts for w in words_of(pa.array([text]), LETTERS)]
    features = [_features(w) for w in words]
    tuning = np.arange(len(texts)) % 4 == 3
    seen = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for i in np.flatnonzero(~tuning):
        seen[labels[i], np.unique(features[i])] += 1
    # Only words whose share of toxic texts is beyond chance get a vector, which starts from that share.
    share = labels[~tuning].mean() if len(texts) else 0
    expected = seen.sum(0) * share
    known = np.flatnonzero((seen.sum(0) >= 4) & (np.abs(seen[1] - expected) > 4 * np.sqrt(expected * (1 - share) + 1e-9)))
    ids = np.zeros(1 << BUCKET_BITS, np.int16 if len(known) < 1 << 15 else np.int32)
    ids[known] = np.arange(1, len(known) + 1)
    vectors = rng.normal(0, 0.05, (len(known) + 1, SIZE))
    rates = (seen[:, known] + 3) / (np.bincount(labels[~tuning], minlength=2)[:, None] + 6)
    vectors[1:, 0] = np.log(rates[1] / rates[0])
    vectors[0] = 0
    model = ToxicityNet(ids, ConvNet.fresh(vectors, WIDTHS, FILTERS, rng))
    for f in model.net.filters:
        f[:, 0, : FILTERS // 2] += 1 / len(f)
    totals = np.bincount(labels, minlength=2)
    if not totals.all() or len(texts) < 8:
        model.cuts += 1e3
        return model
    model.net.train([ids[features[i]] for i in np.flatnonzero(~tuning)], labels[~tuning], epochs, rng)
    tuned = np.flatnonzero(tuning)
    raw = np.array([model.raw(words[i])[0] for i in tuned])
    groups = np.array([model.language(words[i])[0] for i in tuned])
    weights = np.where(labels == 1, prior / totals[1], (1 - prior) / totals[0])[tuned]
    if len(np.unique(labels[tuned])) == 2:
        model.cuts[:] = best_cut(raw, labels[tuned], weights)
        for group in range(len(model.cuts)):
            own = groups == group
            if (np.bincount(labels[tuned][own], minlength=2) >= 10).all():
                model.cuts[group] = best_cut(raw[own], labels[tuned][own], weights[own])
    return model


def score(docs: DataFrame, model: ToxicityNet, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the id column, `score` (0 to 1) and `predicted` (1 from `CUT` on).

    Null and empty texts are scored as texts without words. Repeated rows each get their score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([model.scores(words) for words in words_of(batch.column(1), LETTERS)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= CUT).astype(np.int32))], [id_column, "score", "predicted"])

    return docs.select(id_column, text).mapInArrow(run, f"{docs.schema[id_column].simpleString().replace(':', ' ', 1)}, score double, predicted int")


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityNet:
    """Fit on at most `per_label` texts of each label, chosen by a hash of doc_id, from two thirds of the documents."""
    return fit(*labelled_texts(docs, labels.where(fold("doc_id", 3) != 1), "toxic", per_label))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; `held_out` marks the third of the documents whose labels were not used."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, model: ToxicityNet) -> DataFrame:
    """The rows whose text scores below `CUT`, with all their columns. Only texts are sent to Python, and nothing comes back but the verdict."""

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(words) for words in words_of(texts, LETTERS)] or [np.zeros(0)]) < CUT)

    return docs.where(clean("text"))
