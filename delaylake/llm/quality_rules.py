"""Rules on single documents, and lines that a host repeats over its documents.

The line rule counts in how many different documents of a host a line occurs.
Lines above the limit are page furniture and do not count as content; a
document that is left with too little is rejected.  Copies of one text count
once, so being copied does not make a document's own lines frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from delaylake.llm.near_duplicates import MIX, scramble
from delaylake.session import fresh_dir

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LINE_DOCS = 30
MIN_OWN_PERCENT = 20


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside runs of ``width`` words that occur twice or more in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = scramble(runs * np.uint64(MIX[0]) + hashes[k : k + n])
    order = np.argsort(runs)
    equal = runs[order][1:] == runs[order][:-1]
    if not equal.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.union1d(order[1:][equal], order[:-1][equal])
    edges[again] += 1
    edges[again + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def line_key(line: bytes, host: str | None) -> bytes:
    """Digest of a line of a host, without regard to case and outer white space."""
    prefix = b"\x00" if host is None else b"\x01" + host.encode() + b"\x00"
    return xxhash.xxh3_128_digest(prefix + line.strip().lower())


def measures(text: str, host: str | None) -> tuple:
    """Counts of one text, and (hash, words) of its distinct lines with a word."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    content: dict[bytes, int] = {}
    for line in lines:
        key = line.strip().lower()
        content[key] = content.get(key, 0) + len(line.split())
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
        [{"line": line_key(line, host), "words": n} for line, n in content.items()],
    )


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_key, the measures, lines) per row of ``docs(doc_id, source, text)``."""

    def measure(batches):
        kinds = [pa.int64()] * len(MEASURES) + [pa.list_(pa.struct([("line", pa.binary()), ("words", pa.int64())]))]
        for batch in batches:
            found = [measures(t or "", h) for t, h in zip(batch["text"].to_pylist(), batch["source"].to_pylist())]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["text_key"], *columns], ["row", "doc_id", "text_key", *MEASURES, "lines"]
            )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text", F.col("source").cast("string")
    )
    counts = ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(measure, f"row long, doc_id long, text_key long, {counts}, lines array<struct<line:binary,words:long>>")


def frequent_lines(lines: DataFrame, max_line_docs: int) -> DataFrame:
    """(line): those of ``lines(line, text_key)`` that more than ``max_line_docs`` different texts hold."""
    return lines.select("line", "text_key").distinct().groupBy("line").count().where(F.col("count") > max_line_docs).select("line")


@F.arrow_udf(StringType())
def _other_lines(texts: pa.Array, hosts: pa.Array, gone: pa.Array) -> pa.Array:
    left = []
    for text, host, keys in zip(texts.to_pylist(), hosts.to_pylist(), gone.to_pylist()):
        if text and keys:
            dropped = set(keys)
            text = b"\n".join(x for x in text.encode().split(b"\n") if line_key(x, host) not in dropped).decode()
        left.append(text)
    return pa.array(left, pa.string())


def without_frequent_lines(docs: DataFrame, max_line_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """``docs`` with the lines that are frequent at their source taken out of ``text``.

    What is left holds the ``own_words`` of ``judged_documents``.  NULL texts stay NULL.
    """
    path = fresh_dir(docs.sparkSession, "frequent-lines")
    measured(docs).select("text_key", F.inline("lines")).select("text_key", "line").distinct().write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    # The keys hold the source, so equal texts of several sources can share a list.
    gone = lines.join(frequent_lines(lines, max_line_docs), "line").groupBy(F.col("text_key").alias("_text_key")).agg(F.collect_set("line").alias("_gone"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text")).join(gone, "_text_key", "left")
    return keyed.withColumn("text", _other_lines("text", F.col("source").cast("string"), "_gone")).select(*docs.columns)


def judged_documents(docs: DataFrame, max_line_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """Per document: its measures, ``own_words``, ``base_failed`` and ``kept``.

    ``own_words`` are the words outside lines that more than ``max_line_docs``
    different texts of the same source hold.  A document is kept unless a base
    rule fails, it has fewer than ``MIN_WORDS`` own words, or they are less
    than ``MIN_OWN_PERCENT`` of all.  NULL and empty texts have no words and
    fail; a NULL source is a host of its own; repeated rows are judged alike.
    """
    path = fresh_dir(docs.sparkSession, "line-counts")
    measured(docs).write.parquet(path)  # fixes the row numbers; texts are read once
    rows = docs.sparkSession.read.parquet(path)
    lines = rows.select("row", "text_key", F.inline("lines"))
    furniture = lines.join(frequent_lines(lines, max_line_docs), "line").groupBy("row").agg(F.sum("words").alias("shared_words"))
    own = F.col("n_words") - F.coalesce("shared_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = (F.col("own_words") < MIN_WORDS) | (100 * F.col("own_words") < MIN_OWN_PERCENT * F.col("n_words"))
    return rows.join(furniture, "row", "left").withColumn("own_words", own).select(
        "doc_id", *MEASURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "own_words"
    )
