"""Duplicate removal against brute force over the same small documents."""

from __future__ import annotations

import hashlib
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import lines, vectors
from ledgerline.llm.lines import remove_repeated_lines, repeated_lines
from ledgerline.llm.membership import marked_rows
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.passages import remove_repeated_passages
from ledgerline.llm.vectors import similar_vectors
from ledgerline.llm.words import words_of
from ledgerline.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def similar(a, b):
    return 100 * len(a & b) >= 80 * len(a | b)


def smallest_reachable(ids, linked):
    component = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return component


def test_repeated_lines(docs):
    lines = [(r.doc_id, n, frozenset(WORD.findall(line.translate(LOWER))))
             for r in sorted(docs.collect()) for n, line in enumerate((r.text or "").split("\n"))]
    want = {(d, n) for i, (d, n, own) in enumerate(lines) if own and any(s and similar(own, s) for _, _, s in lines[:i])}
    assert {tuple(r) for r in repeated_lines(docs).collect()} == want
    cleaned = {r.doc_id: r.text for r in remove_repeated_lines(docs, removed="gone").collect()}
    for r in docs.collect():
        kept = None if r.text is None else "\n".join(x for n, x in enumerate(r.text.split("\n")) if (r.doc_id, n) not in want)
        assert cleaned[r.doc_id] == kept


def test_line_removal_keeps_clashing_columns(docs):
    with pytest.raises(ValueError, match="n_removed"):
        remove_repeated_lines(docs)
    assert all(r.n_removed == -1 for r in remove_repeated_lines(docs, removed="gone_lines").collect())


def test_a_million_repeated_lines(spark):
    text = "\n".join(["the same four words"] * 1_000_000)
    began = time.time()
    got = remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.text, got.n_removed) == ("the same four words", 999_999) and time.time() - began < 90


def test_repeated_lines_refuse_low_similarities(docs):
    with pytest.raises(ValueError):
        repeated_lines(docs, 75)


def test_lines_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 100)
    tasks, made = [], lines._tasks
    monkeypatch.setattr(lines, "_tasks", lambda *a: tasks.append(made(*a)) or tasks[-1])
    rng = np.random.default_rng(3)
    # Some share enough words with others, some do not.
    own = ["posted by a reader on the page " + " ".join(f"w{x}" for x in rng.integers(0, 30, rng.integers(1, 5))) for _ in range(1500)]
    sets = [frozenset(x.split()) for x in own]
    want = {i for i, s in enumerate(sets) if any(similar(s, t) for t in sets[:i])}
    got = repeated_lines(spark.createDataFrame(list(enumerate(own)), "doc_id long, text string"))
    assert {r.doc_id for r in got.collect()} == want and len(want) < len(own)
    assert len(tasks) == 2
    assert all(t.groupBy("task").count().agg({"count": "max"}).first()[0] < 300 for t in tasks)


def test_similar_lines_share_a_key():
    rng = np.random.default_rng(5)
    for n in [*range(4, 40)] * 20:
        common = rng.integers(0, 3)  # from lines of rare words only to lines of common ones only
        words = np.sort(rng.choice(1 << 40, 2 * n, replace=False).astype(np.uint64))
        levels = np.sort(rng.integers([1, 1, lines.COMMON][common], [lines.COMMON, 12, 12][common], 2 * n))
        lost = int(rng.integers(0, n // 5 + 1))
        added = (20 * n - 100 * lost) // 80
        places = rng.permutation(2 * n)[: n + added]
        own, other = np.sort(places[:n]), np.sort(places[lost:])
        assert similar(set(own), set(other))
        keys = [set(lines._keys(np.array([len(x)]), np.array([0]), levels[x], words[x], 80)[0].tolist()) for x in (own, other)]
        assert keys[0] & keys[1] and len(keys[0]) <= n


def test_lines_without_partners_are_not_stored(spark):
    rng = np.random.default_rng(6)
    own = [" ".join(f"w{x}" for x in rng.integers(0, 300_000, 50)) for _ in range(20_000)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = size()
    assert repeated_lines(spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").repartition(4)).count() == 0
    assert size() - before < sum(map(len, own)) / 10


def test_texts_are_sent_to_python_in_small_batches(spark, monkeypatch):
    described, name = lines._describe, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def checked(*settings):
        run = described(*settings)

        def small(batches):
            for batch in batches:
                assert batch.num_rows <= 1000
                yield from run(iter([batch]))

        return small

    monkeypatch.setattr(lines, "_describe", checked)
    before = spark.conf.get(name)
    docs = spark.range(0, 5000, 1, 1).selectExpr("id AS doc_id", "concat_ws(' ', id, id + 1, id % 7, 'one', 'two') AS text")
    assert repeated_lines(docs.union(docs.selectExpr("doc_id + 5000", "text"))).count() >= 5000
    assert spark.conf.get(name) == before


def test_only_changed_texts_are_sent_to_python(spark, capsys):
    text = "\n".join(["kept in its place", "said once and again", "said once and again"])
    got = remove_repeated_lines(spark.createDataFrame([(1, "nothing to remove"), (2, text), (3, None)], "doc_id long, text string"))
    got.where("n_removed = 0 OR text != ''").explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1
    assert {tuple(r) for r in got.collect()} == {(1, "nothing to remove", 0), (2, "kept in its place\nsaid once and again", 1), (3, None, 0)}


def test_marked_rows_need_no_python(spark, capsys):
    rows, others = spark.range(3000).withColumnRenamed("id", "doc_id"), spark.range(0, 3000, 7).withColumnRenamed("id", "doc_id")
    found, left = ({r.doc_id for r in marked_rows(rows, others, marked=m).collect()} for m in (True, False))
    assert set(range(0, 3000, 7)) <= found and len(found) < 500 and found | left == set(range(3000)) and not found & left
    marked_rows(rows, others).explain()
    assert "Arrow" not in capsys.readouterr().out


def test_quick_hashes_tell_words_apart():
    own = ["a", "b", "ab", "a\0", "eightchr", "eightchrs", "eightchrS", "x" * 31, "x" * 32, "x" * 33, "x" * 40 + "y", "x" * 40 + "Y", "été", "Été"]
    (found,) = words_of(pa.array([" ".join(own), None, "AB"]))
    hashes = found.lower_hashes()
    assert len(set(hashes.tolist())) == len({x.translate(LOWER) for x in own}) and hashes[-1] == hashes[2]


def test_near_duplicates(docs):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r.text or "").translate(LOWER))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    want = smallest_reachable(sets, lambda a, b: bool(sets[a]) and bool(sets[b]) and similar(sets[a], sets[b]))
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, c == i) for i, c in want.items()}


def test_repeated_passages(docs):
    seen, want = set(), {}
    for r in sorted(docs.collect()):
        words = WORD.findall(r.text or "")
        covered = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, c in zip(words, covered, strict=True) if not c)
        want[r.doc_id] = len(words), sum(covered), hashlib.sha256(kept.encode()).hexdigest()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()} == want


def test_similar_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    own = [[float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.25] for i in range(150)]
    own += [own[0], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 3]
    x = {i: np.array(v, float) / np.linalg.norm(v) for i, v in enumerate(own[:151])}
    linked = lambda a, b: a in x and b in x and x[a] @ x[b] >= 0.9
    component = smallest_reachable(range(len(own)), linked)
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(list(enumerate(own)), "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (sum(linked(i, j) for j in range(len(own)) if i != j), component[i]) for i in range(len(own))}


def test_similar_vectors_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 64)
    monkeypatch.setattr(vectors, "SAMPLE", 400)
    rng = np.random.default_rng(2)
    own = np.repeat(rng.normal(size=(1000, 32)), 4, 0) + rng.normal(size=(4000, 32)) * 0.3
    own[:1000] = rng.normal(size=32) + rng.normal(size=(1000, 32)) * 0.5  # one dense region
    x = own / np.linalg.norm(own, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(own)], "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in similar_vectors(table).orderBy("vec_id").collect()])
    assert (got <= want).all()
    for part in (slice(0, 1000), slice(1000, None)):
        assert got[part].sum() >= 0.995 * want[part].sum() > 1000


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (repeated_lines, near_duplicates, remove_repeated_passages):
        assert job(none).count() == 0
    assert similar_vectors(none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding")).count() == 0
