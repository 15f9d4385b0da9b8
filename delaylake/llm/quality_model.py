"""Quality scores of documents from boosted trees over statistics of their texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from delaylake.llm import boosting

#: Rows that the trees are fitted on; above it, the rows with the smallest hashes are taken.
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7

# Byte classes whose share of a text is a feature.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c", b"\n",
    b".,;:", b"!?", b"#*$%&|<>", b"\"'()[]{}", b"/\\@_=+-~^`", bytes(range(128, 256)),
)
SHARES = np.array([[b in c for b in range(256)] for c in CLASSES], float)


def statistics(text: str) -> np.ndarray:
    """Shares of byte classes, lengths, and how much words and lines repeat."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    n = max(len(words), 1)
    pairs = len(set(zip(words, words[1:])))
    return np.concatenate((
        SHARES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(len(raw), 1),
        [
            np.log1p(len(words)), sizes.mean() if len(words) else 0, sizes.std() if len(words) else 0,
            np.log1p(sizes.max(initial=0)), len(counts) / n, max(counts.values(), default=0) / n, pairs / max(n - 1, 1),
            len(words) / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1),
            sum(w[-1] in b".!?:;,&*$%#|" for w in words) / n, sum(w.isupper() for w in words) / n,
        ],
    ))


@F.arrow_udf(ArrayType(DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t or "").tolist() for t in texts.to_pylist()], pa.list_(pa.float64()))


def in_training(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; the others measure the model."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> boosting.Forest:
    """Trees fitted to ``labels(doc_id, quality)`` of at most ``max_rows`` training documents.

    Only the texts are inputs.  A document labelled several times counts with
    its lowest label; without any label every score is one half.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & in_training(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # max_rows rows
    rows = texts.dropDuplicates(["labelled_id"]).select("labelled_id", "label", document_statistics("text").alias("x")).toPandas()
    rows = rows.sort_values("labelled_id")
    width = len(statistics(""))
    x = np.array(rows["x"].tolist(), float).reshape(-1, width)
    return boosting.fit(x, rows["label"].to_numpy(float))


def scorer(docs: DataFrame, model: boosting.Forest):
    """A function from a text column to its score between 0 and 1 (NULL text: as an empty one)."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        forest = boosting.Forest(*shared.value)
        rows = np.array([statistics(t or "") for t in texts.to_pylist()]).reshape(len(texts), -1)
        return pa.array(forest.probability(rows) if len(rows) else [], pa.float64())

    return score


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, its score, and 1 if the score is high enough to keep it.

    NULL and empty texts are scored too; repeated rows get equal scores; a
    document without ``doc_id`` is not held out.
    """
    score = scorer(docs, fit_quality(docs, labels))
    scored = docs.select("doc_id", score("text").alias("score"))
    held_out = F.coalesce(~in_training(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
