"""Finds test items in training texts with a BM25 index of the items.

Every passage of every text is a query against the index. Block-max pruning keeps this cheap: an item is only
scored if the best scores that its block could reach, summed over the passage's words, pass the threshold.
What is retrieved counts as a leak if both the item's question and its answer stand in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import KINDS, windows, words_of

#: Words are runs of letters and digits.
ALPHANUMERIC = ((KINDS == 1) | (KINDS == 2)).astype(np.uint8)
#: BM25's usual saturation and length parameters.
K1, B = 1.2, 0.75
#: Items in a block.
BLOCK = 8
#: Words in a row that are compared when a leak is confirmed.
OVERLAP = 3


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer: all but the last sentence and the last one, or two halves of a single one."""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    if len(sentences) > 1:
        return " ".join(sentences[:-1]), sentences[-1]
    words = text.split()
    return " ".join(words[: (len(words) + 1) // 2]), " ".join(words[(len(words) + 1) // 2 :])


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([w.hashes(lower=True) for w in words_of(pa.array([text]), ALPHANUMERIC)] or [np.zeros(0, np.uint64)])


def _runs(hashes: np.ndarray) -> np.ndarray:
    return np.unique(windows(hashes, min(OVERLAP, len(hashes)))) if len(hashes) else hashes


def _expand(offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For postings of several terms: which term each one belongs to, and its place in the index."""
    counts = offsets[terms + 1] - offsets[terms]
    of = np.repeat(np.arange(len(terms)), counts)
    return of, np.arange(len(of)) - (np.cumsum(counts) - counts)[of] + offsets[terms][of]


@dataclass
class ItemIndex:
    """Inverted index of items; scores are shares of what an item scores against itself."""

    ids: list[int]
    texts: list[str]
    #: Words in the longest item.
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        words = [_hashes(t) for t in self.texts]
        keep = sorted((i for i in range(len(words)) if len(words[i])), key=lambda i: len(words[i]))
        self.ids, words = [self.ids[i] for i in keep], [words[i] for i in keep]
        self.parts = [tuple(_runs(_hashes(part)) for part in split_item(self.texts[i])) for i in keep]
        self.longest = max(map(len, words), default=1)
        item = np.repeat(np.arange(len(words)), [len(w) for w in words])
        every = np.concatenate(words or [np.zeros(0, np.uint64)])
        self.terms, term = np.unique(every, return_inverse=True)
        pairs, times = np.unique(term * max(len(words), 1) + item, return_counts=True)
        term, self.item = pairs // max(len(words), 1), pairs % max(len(words), 1)
        found_in = np.bincount(term, minlength=len(self.terms))
        rarity = np.log1p((len(words) - found_in + 0.5) / (found_in + 0.5))
        lengths = np.array([len(w) for w in words] or [1])
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.item] / lengths.mean()))
        self.weight = weight / np.bincount(self.item, weight, minlength=len(words))[self.item] if len(words) else weight
        self.offsets = np.searchsorted(term, np.arange(len(self.terms) + 1))
        blocks, at = np.unique(term * (len(words) // BLOCK + 1) + self.item // BLOCK, return_index=True)
        self.block = blocks % (len(words) // BLOCK + 1)
        self.block_weight = np.maximum.reduceat(self.weight, at) if len(at) else self.weight
        self.block_offsets = np.searchsorted(blocks // (len(words) // BLOCK + 1), np.arange(len(self.terms) + 1))
        self.best = np.maximum.reduceat(self.weight, self.offsets[:-1]) if len(self.terms) else self.weight
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.terms >> np.uint64(48)] = True

    def retrieve(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score of all pairs that score `least` or more; (passage, term) pairs are distinct and sorted."""
        number, of = np.unique(passage, return_inverse=True)
        hopeful = np.bincount(of, self.best[term]) >= least if len(of) else np.zeros(0, bool)
        passage, term = passage[hopeful[of]], term[hopeful[of]]
        n_blocks = len(self.ids) // BLOCK + 1
        of, at = _expand(self.block_offsets, term)
        cells, cell = np.unique(passage[of] * n_blocks + self.block[at], return_inverse=True)
        opened = cells[np.bincount(cell, self.block_weight[at], minlength=len(cells)) >= least]
        hopeful = np.isin(passage, opened // n_blocks)
        passage, term = passage[hopeful], term[hopeful]
        of, at = _expand(self.offsets, term)
        inside = np.isin(passage[of] * n_blocks + self.item[at] // BLOCK, opened)
        of, at = of[inside], at[inside]
        pairs, pair = np.unique(passage[of] * max(len(self.ids), 1) + self.item[at], return_inverse=True)
        scores = np.bincount(pair, self.weight[at], minlength=len(pairs))
        good = scores >= least - 1e-9
        return pairs[good] // max(len(self.ids), 1), pairs[good] % max(len(self.ids), 1), scores[good]


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.5, least_overlap: float = 0.5, most_items: int = 1_000_000) -> DataFrame:
    """Test items that stand in training texts: doc_id, item_id, score, question_overlap, answer_overlap.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. Passages are twice as long as the
    longest item and overlap by half, so that every item fits into one. `score` is the passage's BM25 score as a share
    of the item's own; the overlaps are the shares of the three-word runs of question and answer in the passage.
    One row comes out for each document and item, with the best passage. Null and empty texts leak nothing. The index goes
    to every executor; ValueError is raised if there are more than `most_items` items.
    """
    rows = items.select("item_id", "text").where(F.col("text").isNotNull()).limit(most_items + 1).collect()
    if len(rows) > most_items:
        raise ValueError(f"more than {most_items} items")
    rows.sort()
    index = ItemIndex([r.item_id for r in rows], [r.text for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        step = index.longest
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), {}
            for words in words_of(batch.column(1), ALPHANUMERIC) if len(index.ids) else ():
                hashes, counts = words.hashes(lower=True), words.counts()
                at = np.flatnonzero(index.maybe[hashes >> np.uint64(48)])
                term = np.minimum(np.searchsorted(index.terms, hashes[at]), len(index.terms) - 1)
                at, term = at[index.terms[term] == hashes[at]], term[index.terms[term] == hashes[at]]
                # A text's passages are numbered on from those of the texts before; passage p has steps p and p + 1.
                begin = np.cumsum(counts // step + 2) - (counts // step + 2) + 1
                row = words.rows()[at]
                own = begin[row] + (at - words.row[row]) // step
                pairs = np.unique(np.concatenate([own, own - 1]) * len(index.terms) + np.concatenate([term, term]))
                for passage, item, score in zip(*index.retrieve(pairs // len(index.terms), pairs % len(index.terms), least_score), strict=True):
                    i = int(np.searchsorted(begin, passage + 1, "right")) - 1
                    first = words.row[i] + max(0, passage - begin[i]) * step
                    last = min(words.row[i] + (passage - begin[i] + 2) * step, words.row[i + 1])
                    inside = _windows_of(hashes[first:last], index.parts[item])
                    if min(inside) >= least_overlap:
                        key = ids[words.first + i], index.ids[item]
                        found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (float(score), *inside))
            columns = [*zip(*found, strict=True)] + [*zip(*found.values(), strict=True)] or [[]] * 5
            types = [pa.int64()] * 2 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def _windows_of(passage: np.ndarray, parts: tuple[np.ndarray, np.ndarray]) -> tuple[float, float]:
    """The share of each part's word runs that the passage has; an empty part counts as found."""
    own = {size: windows(passage, size) for size in range(1, OVERLAP + 1)}
    every = np.concatenate(list(own.values()))
    return tuple(float(np.isin(part, every).mean()) if len(part) else 1.0 for part in parts)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, one row for each document and item."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
