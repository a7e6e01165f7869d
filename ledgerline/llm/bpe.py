"""Byte-level BPE by prefix dynamic programming.

Of all token sequences that spell a prefix of a text, exactly one is the BPE encoding of that prefix. The
table keeps the last token of that sequence for every prefix length. A token may follow the encoding
of a shorter prefix if merging could never join bytes across the border between the two tokens; only one
token passes for each prefix. Text can therefore be appended without encoding the start again, and
after an edit only the prefixes from the edit on are computed anew.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: The published split pattern of these rank files; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose ids a Python worker keeps.
CACHED_PIECES = 400_000
NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Ranks of tokens, and which tokens may stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.bytes_of: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        #: Finds every token that ends at a position, longest first; bytes stand as Latin-1 characters.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        #: Whether two tokens may stand side by side, by the first id times 2**32 plus the second.
        self.borders: dict[int, bool] = {}

    def _last_merge(self, token: bytes) -> int:
        """Where the last merge that makes a token joins its two halves."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
            if parts[best] + parts[best + 1] not in self.ranks:
                raise ValueError(f"merges never make the token {token!r}")
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return len(parts[0])

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is made, smallest first, each with the
        rank of the merge that ends it."""
        known = self._edges.get((token, right))
        if known is None:
            part, ended, known = self.bytes_of[token], NEVER, []
            while True:
                known.append((part, ended))
                if len(part) == 1:
                    break
                ended, cut = self.ranks[part], self._last_merge(part)
                part = part[cut:] if right else part[:cut]
            known.reverse()
            self._edges[token, right] = known
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE of both tokens' bytes together gives just these two tokens.

        Merges happen in order of rank, and from left to right where ranks are equal.
        """
        a, b, i, j = self._edge(left, True), self._edge(right, False), 0, 0
        while True:
            (x, x_ended), (y, y_ended) = a[i], b[j]
            across = self.ranks.get(x + y, NEVER)
            if across < x_ended and across <= y_ended and across != NEVER:
                allowed = False
                break
            if x_ended == y_ended == NEVER:
                allowed = True
                break
            if x_ended <= y_ended:
                i += 1
            else:
                j += 1
        if len(self.borders) >= 1_000_000:
            self.borders.clear()
        self.borders[left << 32 | right] = allowed
        return allowed


class PrefixTable:
    """The encoding of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the table of what stands there already stays."""
        self.piece += more
        last, borders, may_follow = self.last, self.vocabulary.borders, self.vocabulary.may_follow
        known = len(last)
        first = max(0, known - self.vocabulary.longest)
        last += [-1] * len(more)
        for end, (token, length) in self.vocabulary.endings.iter(self.piece[first:].decode("latin-1")):
            end += first + 1
            if end < known or last[end] >= 0:
                continue
            if length < end:
                before = last[end - length]
                allowed = borders.get(before << 32 | token)
                if not (may_follow(before, token) if allowed is None else allowed):
                    continue
            last[end] = token

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace bytes start to stop; prefixes that end before the edit are kept."""
        rest = self.piece[stop:]
        self.piece = self.piece[:start]
        del self.last[start + 1 :]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        """The ids of the whole piece."""
        ids, end = [], len(self.piece)
        while end:
            ids.append(self.last[end])
            end -= len(self.vocabulary.bytes_of[ids[-1]])
        return ids[::-1]


class _Pieces(dict):
    """Packed ids by piece, encoded when first met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, data).tokens()
        packed = np.array(ids, "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class Codec:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers, and back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self._split = regex.compile(pattern)
        self._pieces = _Pieces(self.vocabulary)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def _codec(key: str, ranks: dict[bytes, int]) -> Codec:
    """One codec for each vocabulary and Python worker, kept between tasks."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks)
    return _codecs[key]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """Encode every whole text, decode the ids again and describe both.

    Returns the id column, `n_tokens`, `ids_sha256` (over the ids as little-endian unsigned 32-bit
    integers), `decoded_sha256` (over the decoded bytes), and the ids themselves as `ids` (packed in the
    same way) unless `ids` is false. Null texts count as empty. One row comes out for each row, repeated
    ones too; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    fields = [docs.schema[id_column].simpleString().replace(":", " ", 1), "n_tokens long", "ids_sha256 string", "decoded_sha256 string"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                packed = [codec.encode(x.as_py() or "") for x in part.column(1)]
                columns = [
                    part.column(0),
                    pa.array([len(x) // 4 for x in packed], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in packed]),
                    pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in packed]),
                ]
                names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(packed, pa.binary())] * ids, names + ["ids"] * ids)

    return docs.select(id_column, text).mapInArrow(encode, ", ".join(fields + ["ids binary"] * ids))


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the 50k byte-level vocabulary in TOKENIZER_DIR."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), read_ranks(path), ids=False)
