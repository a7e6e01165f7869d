"""Secrets in texts: three patterns, and a character network for what the patterns miss.

The patterns find assigned passwords and tokens, access key ids and long hexadecimal strings. A convolutional
network reads every other long run of key characters together with the text around it. It learns from the patterns'
findings in all texts, and from random keys of further shapes put between the words of the same texts.
"""

from __future__ import annotations

import copy
import hashlib
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.nets import ConvNet, sigmoid
from ledgerline.llm.sampling import hash_limit
from ledgerline.session import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Runs of hexadecimal digits, 16 characters at least.
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "network")
BEFORE, AFTER = 24, 4
SIZE, FILTERS, WIDTHS = 8, 16, (2, 4, 6)
#: The share of the keys held back from training that the network must find again, in every shape.
RECALL = 0.95

#: What the characters of generated keys are drawn from.
SHAPES = {
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "links": string.ascii_letters + string.digits + "-_",
    "capitals": string.ascii_uppercase + string.digits,
    "small": string.ascii_lowercase + string.digits,
    "hexadecimal": string.digits + "ABCDEF",
}
#: Generated keys have from 20 to 64 characters.
LENGTHS = (20, 65)
#: Windows that one task learns from in a round.
LESSONS_PER_TASK = 100_000
LESSON = "kind string, piece string, start int, end int, held boolean, place long"

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind number) of the pattern findings, by start, then kind; positions count code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(*m.span(), 2) for m in LONG_HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Every run of at least 16 characters that keys are written in."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def _overlaps(span: tuple[int, int], spans: list[Span]) -> bool:
    return any(a < span[1] and span[0] < b for a, b, _ in spans)


def _ids(text: str, start: int, end: int) -> np.ndarray:
    """Character ids of a candidate and its context, each with an id for inside or outside."""
    first = max(0, start - BEFORE)
    window = np.frombuffer(text[first : end + AFTER].encode("latin-1", "replace"), np.uint8).astype(np.int32)
    place = np.arange(first, first + len(window))
    return np.stack([window + 1, np.where((place >= start) & (place < end), 257, 258)], 1)


@dataclass
class SecretNet:
    net: ConvNet
    cut: float

    def scores(self, windows: list[np.ndarray]) -> np.ndarray:
        """How likely each candidate is a secret, with `cut` at 0.5."""
        if not windows:
            return np.zeros(0)
        return sigmoid(self.net.logits(np.concatenate(windows), np.array([len(w) for w in windows])) - self.cut)


def random_key(shape: str, rng: np.random.Generator) -> str:
    """A key of one of the `SHAPES`, of any length in `LENGTHS`."""
    return "".join(rng.choice(list(SHAPES[shape]), rng.integers(*LENGTHS)))


def joined_words(words: list[str], rng: np.random.Generator) -> str:
    """Some neighbouring words as names, paths and links join them, at times with a number: long, but no secret."""
    at = rng.integers(len(words))
    chosen = [re.sub(r"[^A-Za-z0-9]", "", w) for w in words[at : at + 8]]
    if rng.random() < 0.3:
        chosen.insert(int(rng.integers(1, 4)), str(rng.integers(1, 10 ** int(rng.integers(1, 9)))))
    change = (str, str.lower, str.upper, str.capitalize)[rng.integers(4)]
    joint, length = ("", "-", "_", "/")[rng.integers(4)], rng.integers(16, 50)
    while len(chosen) > 1 and len(joint.join(chosen[:-1])) >= length:
        chosen.pop()
    return joint.join(map(change, chosen))


def _between(words: list[str], run: str, rng: np.random.Generator) -> tuple[str, int, int]:
    """A run of characters put between two words of a text, and where it starts and ends."""
    at = rng.integers(len(words) + 1)
    before = " ".join([*words[max(0, at - 6) : at], ""])
    return f"{before}{run} {' '.join(words[at : at + 2])}", len(before), len(before) + len(run)


def fit(texts: Iterable[str], most: int = 3000, generated: int = 300, epochs: int = 6, seed: int = 3) -> SecretNet:
    """A first network, from the candidates of some texts, at most `most` of either label, and from generated ones.

    `generated` random keys of each shape, and as many joined words as keys, are put between words of the texts. The first
    half of the epochs tells these and the patterns' findings apart. Then the other candidates join as clean examples, save
    those that look like keys by now, for texts may hold secrets of any shape. A fourth of the secrets is held back;
    the cut is the highest one that still finds `RECALL` of these in every shape. Without texts nothing passes.
    """
    rng = np.random.default_rng(seed)
    clean, secrets = [], {"patterns": []} | {shape: [] for shape in SHAPES}
    sample: list[list[str]] = []
    for text in texts:
        known = pattern_spans(text)
        for span in candidates(text):
            own = secrets["patterns"] if _overlaps(span, known) else clean
            if len(own) < most:
                own.append(_ids(text, *span))
                if own is clean:  # words in capitals are rare in the sample, and no secrets either
                    clean.append(_ids(text.upper() if text.isascii() else text, *span))
        words = [w for w in text.split() if len(w) < 16]
        if words and len(sample) < most:
            at = rng.integers(len(words))
            sample.append(words[at : at + 20])
    vectors = rng.normal(0, 0.3, (259, SIZE))
    vectors[0] = 0
    model = SecretNet(ConvNet.fresh(vectors, WIDTHS, FILTERS, rng), 1e3)
    if not sample:
        return model
    surroundings = lambda: sample[rng.integers(len(sample))]
    for shape in SHAPES:
        secrets[shape] = [_ids(*_between(surroundings(), random_key(shape, rng), rng)) for _ in range(generated)]
    joined = [_ids(*_between(surroundings(), joined_words(surroundings(), rng), rng)) for _ in range(generated * len(SHAPES))]
    known = [w for own in secrets.values() for i, w in enumerate(own) if i % 4 != 3]
    raw = lambda windows: model.net.logits(np.concatenate(windows), np.array([len(w) for w in windows]))
    for part in (epochs // 2, epochs - epochs // 2):
        most_rows = max(len(joined), len(known))
        even = [own[i % len(own)] for own in (joined, known) for i in range(most_rows)]
        model.net.train(even, np.repeat([0, 1], most_rows), part, rng, word_rate=0.1)
        if clean:
            joined = joined + [w for w, score in zip(clean, raw(clean), strict=True) if score < 0]
            clean = []
    cuts = []
    for held in (own[3::4] for own in secrets.values()):
        if held:
            cuts.append(np.sort(raw(held))[int((1 - RECALL) * len(held))])
    model.cut = float(min(cuts)) - 1e-6
    return model


def _lessons(text: str, rng: np.random.Generator) -> Iterator[tuple[str, str, int, int]]:
    """What a text teaches: its candidates, a random key and some joined words, each by kind with the text around it."""
    known = pattern_spans(text)
    for span in candidates(text):
        first = max(0, span[0] - BEFORE)
        piece, place = text[first : span[1] + AFTER], (span[0] - first, span[1] - first)
        if _overlaps(span, known):
            yield "patterns", piece, *place
        else:
            yield "other", piece, *place
            yield "other", piece.upper() if piece.isascii() else piece, *place
    words = [w for w in text.split() if len(w) < 16]
    if words:
        at = rng.integers(len(words))
        own = words[at : at + 20]
        shape = list(SHAPES)[rng.integers(len(SHAPES))]
        yield shape, *_between(own, random_key(shape, rng), rng)
        yield "joined", *_between(own, joined_words(own, rng), rng)


def lessons(docs: DataFrame) -> DataFrame:
    """The lessons of every text, each with its `place` in the order of learning; a fourth of the texts is `held` back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for seed, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held = zlib.crc32(text.encode()) % 4 == 3
                rows += [(*lesson, held, seed) for lesson in _lessons(text, np.random.default_rng(seed % (1 << 64)))]
            if rows:
                names = ["kind", "piece", "start", "end", "held", "place"]
                types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("doc_id", "text"), "text")
    return texts.mapInArrow(run, LESSON)


def _logits(net: ConvNet, windows: list[np.ndarray]) -> np.ndarray:
    parts = [windows[i : i + 500] for i in range(0, len(windows), 500)]
    return np.concatenate([np.zeros(0), *(net.logits(np.concatenate(p), np.array([len(w) for w in p])) for p in parts)])


def _windows(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [_ids(*row) for row in zip(*(batch.column(name).to_pylist() for name in ("piece", "start", "end")), strict=True)]


def _learn(net: ConvNet, seed: int):
    """Train a copy of the network on the lessons of a task; one row for each weight, times the number of lessons."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, n = copy.deepcopy(net), np.random.default_rng(seed), 0
        for batch in batches:
            kinds, windows = np.array(batch.column(0).to_pylist()), _windows(batch)
            # Texts may hold secrets of any shape: candidates that look like keys are no clean examples.
            other = np.flatnonzero(kinds == "other")
            clean = [windows[i] for i in other[_logits(net, [windows[i] for i in other]) < 0]] + [windows[i] for i in np.flatnonzero(kinds == "joined")]
            known = [windows[i] for i in np.flatnonzero((kinds != "other") & (kinds != "joined"))]
            most = max(len(clean), len(known))
            both = [(x[i % len(x)], label) for label, x in enumerate((clean, known)) if x for i in range(most)]
            if both:
                own.train([w for w, _ in both], np.array([label for _, label in both]), 1, rng, batch=32, word_rate=0.1)
                n += batch.num_rows
        if n:
            weights = np.concatenate([a.ravel() for a in own.arrays()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights * n), pa.array(np.full(len(weights), n))], ["weight", "total", "n"])

    return run


def learn_from_all(docs: DataFrame, model: SecretNet, rounds: int = 2) -> SecretNet:
    """Go on training a network on every text of `docs`, and set its cut by all texts that are held back.

    In each round every task trains its own copy, and the mean of the copies goes on. The cut is the highest one that still
    finds `RECALL` of the held-back secrets in every shape. Only the mean weights and one cut for each shape reach the driver.
    """
    model = copy.deepcopy(model)
    found = stored(lessons(docs), "lessons")
    taught = found.where("NOT held OR kind = 'other'")
    taught = taught.repartition(1 + taught.count() // LESSONS_PER_TASK, "place").sortWithinPartitions("place", "kind", "piece", "start")
    for part in range(rounds):
        copies = taught.mapInArrow(_learn(model.net, part), "weight int, total double, n long")
        mean = copies.groupBy("weight").agg((F.sum("total") / F.sum("n")).alias("mean")).toArrow().sort_by("weight").column("mean").to_numpy()
        if len(mean):
            model.net.set_arrays(mean)
    net = model.net

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_logits(net, _windows(batch)))], ["kind", "logit"])

    held = found.where("held AND kind NOT IN ('other', 'joined')").mapInArrow(score, "kind string, logit double")
    cuts = held.groupBy("kind").agg(F.percentile_approx("logit", 1 - RECALL, 10_000).alias("cut")).agg(F.min("cut")).first()[0]
    if cuts is not None:
        model.cut = cuts - 1e-6
    return model


def all_spans(text: str, model: SecretNet) -> list[Span]:
    """Pattern findings and the further candidates that the network takes for secrets, in order."""
    found = pattern_spans(text)
    rest = [span for span in candidates(text) if not _overlaps(span, found)]
    scores = model.scores([_ids(text, *span) for span in rest])
    found += [(*span, 3) for span, score in zip(rest, scores, strict=True) if score >= 0.5]
    return sorted(found, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, model: SecretNet, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every whole text: the id column and `found`, an array of (kind, start, end).

    Positions count code points, the end is exclusive. Null and empty texts have none. One row comes out for
    each row, repeated ones too; other columns are dropped.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(KINDS[k], a, b) for a, b, k in all_spans(x.as_py() or "", model)] for x in batch.column(1)]
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], [id_column, "found"])

    return docs.select(id_column, text).mapInArrow(find, f"{docs.schema[id_column].simpleString().replace(':', ' ', 1)}, found array<struct<kind:string,start:int,end:int>>")


def training_texts(docs: DataFrame, most: int) -> DataFrame:
    """At most `most` texts to start from, chosen by a hash of doc_id: half from those with a pattern finding, half from all.

    So the first network has findings to learn from however rare they are in the corpus.
    """
    docs = docs.where(F.col("text").isNotNull()).select("doc_id", "text")

    def with_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).filter(pa.array([bool(pattern_spans(x.as_py())) for x in batch.column(1)], pa.bool_()))

    order = F.xxhash64("doc_id"), "doc_id"
    chosen = []
    for ids in (stored(docs.mapInArrow(with_findings, "doc_id long"), "findings"), docs.select("doc_id")):
        near = ids.where(F.xxhash64("doc_id") <= hash_limit(most // 2, ids.count()))
        chosen.append(near.orderBy(*order).limit(most // 2))
    # Only ids are sorted; the texts are read again for the few that were chosen.
    return docs.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"]).orderBy(*order).limit(most)


def document_secrets(spark: SparkSession, root: str, sample_texts: int = 6000) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern findings, and all spans.

    The network learns from every document (see `learn_from_all`); `sample_texts` of them give its first weights.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    first = fit(r.text for r in training_texts(docs, sample_texts).toLocalIterator())
    found = find_secrets(docs, learn_from_all(docs, first))
    by_pattern = F.filter("found", lambda s: s.kind != KINDS[3])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined("found").alias("spans"))
