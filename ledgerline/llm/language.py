"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language, so the slots of an n-gram, combined with AND,
name all languages that use it. A text's n-grams vote for those languages; the votes that the filter
gives by chance are taken off before the shares are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.sampling import fold, near_front, sample_per_label
from ledgerline.llm.words import LETTERS, row_slices, utf8

UNDETERMINED = "und"
#: n-grams of four bytes, lower-cased, with everything but letters read as a space.
GRAM = 4
_NORMAL = np.where(LETTERS == 1, np.arange(256), 32).astype(np.uint32)
_NORMAL[65:91] += 32
_NO_LETTER = np.uint32(0x20202020)
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte; three spaces follow the last one."""
    normal = np.full(len(data) + GRAM, 32, np.uint32)
    normal[1 : len(data) + 1] = _NORMAL[data]
    n = len(data) + 1
    return normal[:n] | normal[1 : n + 1] << np.uint32(8) | normal[2 : n + 2] << np.uint32(16) | np.append(normal[3 : n + 2], np.uint32(32)) << np.uint32(24)


@dataclass
class LanguageFilter:
    """Languages and the n-grams that each one uses. At most 64 languages."""

    languages: list[str]
    bits: int = 20
    slots: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        if len(self.languages) > 64:
            raise ValueError("at most 64 languages")
        self.slots = np.zeros(1 << self.bits, np.uint8 if len(self.languages) <= 8 else np.uint64)

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * h) >> np.uint32(32 - self.bits) for h in _HASHES]

    def add(self, language: int, grams: np.ndarray) -> None:
        for places in self._places(grams):
            self.slots[places] |= self.slots.dtype.type(1 << language)

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the languages that contain it, as a bitmask."""
        first, *rest = (self.slots[places] for places in self._places(grams))
        for more in rest:
            first &= more
        return first

    def chance(self) -> np.ndarray:
        """For each language, how often the filter claims an n-gram that was never added."""
        one = self.slots.dtype.type(1)
        return np.array([((self.slots >> self.slots.dtype.type(i)) & one).mean() ** len(_HASHES) for i in range(len(self.languages))])

    def shares(self, data: np.ndarray, offsets: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language uses."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        grams = _grams(data)[1 : len(data) + 1]
        real = grams != _NO_LETTER
        found = self.lookup(grams)
        found[~real] = 0
        full = np.flatnonzero(np.diff(offsets) > 0)
        if len(full):
            begin = offsets[:-1][full]
            total = np.maximum(np.add.reduceat(real.astype(np.int64), begin), 1)
            for i in range(len(self.languages)):
                votes = np.add.reduceat((found >> found.dtype.type(i) & found.dtype.type(1)).astype(np.int64), begin)
                out[full, i] = np.clip((votes / total - chance[i]) / (1 - chance[i] + 1e-9), 0, 1)
        return out


def fit(rows: Iterable[tuple[str, str]], own_share: float = 0.3, least: int = 2) -> LanguageFilter:
    """Learn from (text, language) rows.

    An n-gram belongs to a language if it occurs there `least` times and at a rate of at least
    `own_share` of its highest rate in any language; stray foreign passages thus add nothing.
    """
    texts: dict[str, list[bytes]] = {}
    for text, language in rows:
        texts.setdefault(language, []).append(text.encode())
    model = LanguageFilter(sorted(texts))
    known = []
    for language in model.languages:
        grams = _grams(np.frombuffer(b" ".join(texts[language]), np.uint8))
        grams, counts = np.unique(grams[grams != _NO_LETTER], return_counts=True)
        known.append((grams, counts, counts / max(counts.sum(), 1)))
    every = np.unique(np.concatenate([grams for grams, _, _ in known])) if known else np.zeros(0, np.uint32)
    highest = np.zeros(len(every))
    for grams, _, rate in known:
        at = np.searchsorted(every, grams)
        highest[at] = np.maximum(highest[at], rate)
    for i, (grams, counts, rate) in enumerate(known):
        model.add(i, grams[(counts >= least) & (rate >= own_share * highest[np.searchsorted(every, grams)])])
    return model


def identify(docs: DataFrame, model: LanguageFilter, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id column, `lang_pred` and `score`, the share of the text's n-grams that this language
    uses (0 to 1). Null texts, texts without a letter, and all texts if the model knows no language, get
    'und' and 0. On equal shares the first language in alphabetical order wins.
    """
    names, chance = np.array([*model.languages, UNDETERMINED], object), model.chance()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for first, last in row_slices(offsets) if len(names) > 1 else ():
                part = data[offsets[first] : offsets[last]]
                shares = model.shares(part, offsets[first : last + 1] - offsets[first], chance)
                best[first:last], score[first:last] = shares.argmax(1), shares.max(1)
            # Dashes, quotes and currency signs are in n-grams too, but do not make a language.
            letterless = ~pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best[letterless], score[letterless] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(score)], [id_column, "lang_pred", "score"])

    return docs.select(id_column, text).mapInArrow(predict, f"{docs.schema[id_column].simpleString().replace(':', ' ', 1)}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str, per_language: int = 1000) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The filter is fitted on at most `per_language` texts of each language, chosen by a hash of doc_id.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    known = docs.where((fold("doc_id", 3) != 1) & F.col("text").isNotNull())
    model = fit((r.text, r.lang) for r in sample_per_label(near_front(known, "lang", "doc_id", per_language), "lang", "doc_id", per_language).collect())
    return identify(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
