"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo the number of folds."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(column.cast("string").cast("binary")) % folds


def sample_per_label(rows: DataFrame, label: str, id_column: str, per_label: int, max_labels: int = 64) -> DataFrame:
    """At most `per_label` rows of each label, chosen by a hash of the id, whatever the partitioning.

    Each partition first keeps only its own best rows, so a label with a third of all rows moves no more
    than the sample. Raises ValueError if the column has more than `max_labels` values.
    """
    labels = [r[0] for r in rows.select(label).where(F.col(label).isNotNull()).distinct().limit(max_labels + 1).collect()]
    if len(labels) > max_labels:
        raise ValueError(f"{label} has more than {max_labels} values")
    parts = [rows.where(F.col(label) == value).orderBy(F.xxhash64(id_column), id_column).limit(per_label) for value in sorted(labels)]
    sample = parts[0] if parts else rows.limit(0)
    for part in parts[1:]:
        sample = sample.unionByName(part)
    return sample


def hash_limit(most: int, count: int) -> int:
    """Below this value lie the hashes of about twice `most` of `count` rows, or all of them."""
    return min(-(1 << 63) + int((1 << 64) * (2 * most + 100) / max(count, 1)), (1 << 63) - 1)


def near_front(rows: DataFrame, label: str, id_column: str, per_label: int, max_labels: int = 64) -> DataFrame:
    """The rows that `sample_per_label` can choose, and about as many others.

    So however many partitions there are, few whole rows are sorted and sent. More labels than it allows pass unfiltered.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().limit(max_labels + 1).collect()
    limit = F.coalesce(F.lit(None).cast("long"), *(F.when(F.col(label) == r[0], F.lit(hash_limit(per_label, r[1]))) for r in counts))
    return rows.where(F.xxhash64(id_column) <= limit) if len(counts) <= max_labels else rows


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels 0 or 1 of a bounded sample, and the share of label 1 among all labelled rows.

    Repeated texts of the sample count once, so that a document copied a thousand times does not make its
    words look telling. Null texts count as empty.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", label).dropDuplicates(["doc_id"])
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    chosen = sample_per_label(labels, label, "doc_id", per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    once = {r.text or "": r[label] for r in sorted(rows, key=lambda r: r.doc_id, reverse=True)}
    texts = sorted(once)
    np.random.default_rng(5).shuffle(texts)
    return texts, np.array([once[t] for t in texts], int), counts.get(1, 0) / max(sum(counts.values()), 1)
