"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into short words by the vocabulary's split pattern.  Each word
starts as its bytes; the adjacent pair with the lowest merge rank is merged,
leftmost first, until no adjacent pair has a rank.  For short words the part
boundaries and the ranks of adjacent parts sit in two contiguous lists: the
lowest rank is found by a scan, its boundary deleted and the two neighbouring
ranks refreshed.  Long words without a break (where repeated scans would be
quadratic) use a heap and give the same tokens.

Spark spreads the rows; every Python worker loads the vocabulary once and
remembers the tokens of frequent words in a bounded table.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
MIXED_SPACE = regex.compile(r" (?:\s|(?<=\s ))")  # a space beside other white space
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_RANK = 1 << 62
SHORT_WORD = 64
REMEMBERED_WORDS = 300_000


class Remembered(dict):
    """Tokens by word: computed on first use, the oldest quarter dropped when full."""

    def __init__(self, tokens):
        self.tokens = tokens

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.tokens(word)
        if len(word) <= SHORT_WORD:
            if len(self) >= REMEMBERED_WORDS:
                for old in list(islice(self, REMEMBERED_WORDS // 4)):
                    del self[old]
            self[word] = found
        return found


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class ByteBpe:
    """A byte-level vocabulary with ranked merges: ``encode`` and ``decode`` of one text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if all(c in byte_of for c in t)}
        self.first_ids = [ids[c] for c in letters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # left id and right id in one number -> rank and merged id in one number
        self.merges = {ids[a] << ID_BITS | ids[b]: rank << ID_BITS | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of.update({i: s.encode() for s, i in self.special.items()})
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.words = Remembered(self.word)
        self.after_space = Remembered(lambda part: tuple(self.split_words(" " + part)))

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by repeated scans over the contiguous list of adjacent ranks."""
        rank = self.merges.get
        ranks = [rank(a << ID_BITS | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            i = ranks.index(lowest)
            parts[i] = merged = lowest & ID_MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << ID_BITS | merged, NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(merged << ID_BITS | parts[i + 1], NO_RANK)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap over a linked list of parts."""
        rank = self.merges.get
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a << ID_BITS | b))]
        heapq.heapify(heap)
        while heap:
            lowest, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two parts has been merged meanwhile
            parts[i], parts[j] = lowest & ID_MASK, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := rank(parts[k] << ID_BITS | parts[after[k]])):
                    heapq.heappush(heap, (r, k, parts[k], parts[after[k]]))
        return [p for p in parts if p >= 0]

    def word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word of the split pattern."""
        parts = [self.first_ids[b] for b in word.encode()]
        return tuple(self.merge_short(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts))

    def split_words(self, text: str):
        return chain.from_iterable(map(self.words.__getitem__, SPLIT.findall(text)))

    def ordinary(self, text: str):
        """Token ids of a text without special tokens.

        The split pattern begins a word at every space between two other
        characters that are no white space, so what follows such a space can be
        looked up whole.  Runs of white space of any kind are cut by what comes
        after them; texts where a space is part of one need the pattern as a whole.
        """
        if MIXED_SPACE.search(text):
            return self.split_words(text)
        first, *rest = text.split(" ")
        return chain(self.split_words(first), chain.from_iterable(map(self.after_space.__getitem__, rest)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's string becomes its one id."""
        pieces = self.special_split.split(text) if self.special_split else [text]
        ids = chain.from_iterable((self.special[p],) if k % 2 else self.ordinary(p) for k, p in enumerate(pieces))
        return np.fromiter(ids, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The vocabulary file's text, read by Spark so that any store works."""
    return spark.read.text(path, wholetext=True).first()[0]


def encoder(spark: SparkSession, path: str):
    """A function from a text column to its token ids (array of int; NULL text: empty array)."""
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(shared.value)
        ids = [bpe.encode(t or "") for t in texts.to_pylist()]
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))

    return encode


def decoder(spark: SparkSession, path: str):
    """A function from a column of token ids to the text they stand for."""
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, path))

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        bpe = load(shared.value)
        return pa.array([bpe.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None for row in tokens], pa.string())

    return decode


def with_tokens(docs: DataFrame, path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``out``.

    A NULL or empty text has no tokens.  Every other column passes through; a
    column already called ``out`` is replaced.
    """
    return docs.withColumn(out, encoder(docs.sparkSession, path)(F.col(text)))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the decoded text.

    The ids are digested as consecutive little-endian unsigned 32-bit integers.
    Each text is encoded once, and neither its ids nor its decoded text leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, path))

    def digests(batches):
        bpe = load(shared.value)
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column("text"):
                tokens = bpe.encode(text.as_py() or "")
                counts.append(len(tokens))
                ids.append(sha256(tokens.astype("<u4").tobytes()).hexdigest())
                texts.append(sha256(bpe.decode(tokens).encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
