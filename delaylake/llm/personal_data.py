r"""Personal data in texts, and terms that give it away.

Patterns find the protected entities (addresses and numbers).  A document that
has lost them may still reveal them by its other words: a term that occurs
almost only in documents with one entity tells as much as the entity itself.
How much is the pointwise mutual information of term and entity over the corpus,
``ln(N * n(t, e) / (n(t) * n(e)))``, against the information of the entity,
``ln(N / n(e))``.  Terms that give away nearly all of it are removed, those
that give away much of it are replaced by a general mark, wherever they stand.

The patterns match what the plain forms in ``KINDS`` match, but never step back
over what they have read, so long runs of digits or letters stay linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.session import fresh_dir

# kind -> (characters without which there is no match, pattern)
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    # [0-9]([ -]?[0-9])+
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TERM = r"[\p{L}\p{N}]{3,}"
TERM_KINDS = ("term", "general")
MIN_TEXTS = 3  # different texts that must hold both a term and an entity
REMOVE_AT, GENERALISE_AT = 0.95, 0.8  # share of an entity's information that a term gives away

SPAN = "array<struct<start:int,order:int,end:int,kind:string>>"


def cut_at(text: Column, pattern: str | Column, hits: Column) -> Column:
    """(start, end, value) of every hit; the texts between hits give the places."""
    gaps = F.split(text, pattern)
    pieces = F.transform(hits, lambda hit, i: F.struct(hit.alias("value"), F.get(gaps, i).alias("before")))
    start = "cast(struct(0, array()) as struct<at:int,found:array<struct<start:int,end:int,value:string>>>)"

    def add(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + F.length(piece["before"])
        end = begin + F.length(piece["value"])
        hit = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(hit)).alias("found"))

    return F.aggregate(pieces, F.expr(start), add, lambda seen: seen["found"])


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def accepted(kind: str, value: Column) -> Column:
    """The test a match must pass beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _entity(kind: str, value: Column) -> Column:
    """One number for all ways to write an entity."""
    return F.xxhash64(F.lit(kind), F.lower(value) if kind == "email" else F.regexp_replace(value, "[^0-9.]", ""))


def replaced(text: Column, spans: Column, mark) -> Column:
    """``text`` with ``mark(span, length)`` in place of every span; length is what the spans before it have left."""
    start = F.expr("cast(struct(0, array()) as struct<at:int,parts:array<string>>)")

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        length = span["end"] - F.greatest(span["start"], done["at"])
        # A span inside the one before it has gone with it.
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(done["parts"], F.array(before, mark(span, length))).alias("parts")
        ))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.aggregate(spans, start, add, rest)


def found_entities(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_key, spans, entities, rest) per row; ``rest`` is the text with spaces over its entities."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text")
    )
    nothing = F.expr("cast(array() as array<string>)")
    rows = rows.withColumns({
        f"{kind}_hits": F.when(F.contains("text", F.lit(needs)), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(nothing)
        for kind, (needs, pattern) in KINDS.items()
    })
    places = "array<struct<start:int,end:int,value:string>>"
    rows = rows.withColumns({
        kind: F.when(F.size(f"{kind}_hits") > 0, F.filter(
            cut_at(F.col("text"), pattern, F.col(f"{kind}_hits")), lambda hit: accepted(kind, hit["value"])
        )).otherwise(F.expr(f"cast(array() as {places})"))
        for kind, (_, pattern) in KINDS.items()
    }).select("row", "doc_id", "text_key", "text", *KINDS)
    spans = [
        F.transform(kind, lambda h: F.struct(h["start"].alias("start"), F.lit(n).alias("order"), h["end"].alias("end"), F.lit(kind).alias("kind")))
        for n, kind in enumerate(KINDS)
    ]
    entities = [F.transform(kind, lambda h: _entity(kind, h["value"])) for kind in KINDS]
    rows = rows.select("row", "doc_id", "text_key", "text", F.array_sort(F.concat(*spans)).alias("spans"), F.array_distinct(F.concat(*entities)).alias("entities"))
    rest = F.when(F.size("spans") == 0, F.col("text")).otherwise(replaced(F.col("text"), F.col("spans"), lambda span, length: F.repeat(F.lit(" "), length)))
    return rows.select("row", "doc_id", "text_key", "spans", "entities", rest.alias("rest"))


def _terms(text: str) -> Column:
    """The different terms of a text, as numbers."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)), lambda w: F.xxhash64(w)))


def revealing_terms(found: DataFrame) -> DataFrame:
    """(term, share): terms and the largest share of an entity's information that they give away."""
    held = found.where(F.size("entities") > 0)
    texts = held.groupBy("text_key").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")).select("row", "copies")
    entities = held.select("row", F.explode("entities").alias("entity")).join(texts, "row")
    entities = entities.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count(F.lit(1)).alias("texts"))
    # An entity in fewer texts shares too few with any term.
    entities = entities.where(F.col("texts") >= MIN_TEXTS).select("entity", "n_entity")
    shared = held.select("row", F.explode("entities").alias("entity")).join(texts, "row").join(entities.select("entity"), "entity")
    shared = shared.groupBy("row", "copies").agg(F.collect_list("entity").alias("shared"))
    pairs = held.select("row", "rest").join(shared, "row").select("copies", "shared", F.explode(_terms("rest")).alias("term"))
    together = pairs.select("copies", "term", F.explode("shared").alias("entity")).groupBy("entity", "term").agg(
        F.sum("copies").alias("n_both"), F.count(F.lit(1)).alias("texts")
    ).where(F.col("texts") >= MIN_TEXTS)
    terms = found.select(F.explode(_terms("rest")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    everything = F.lit(float(max(found.count(), 1)))
    told = F.ln(everything * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    share = told / F.greatest(F.ln(everything / F.col("n_entity")), F.lit(1e-9))
    known = together.join(entities, "entity").join(terms, "term").select("term", share.alias("share"))
    return known.where(F.col("share") >= GENERALISE_AT).groupBy("term").agg(F.max("share").alias("share"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans) per row of ``docs(doc_id, text)``.

    ``spans`` holds (start, order, end, kind) in characters, end exclusive, by
    start and kind: the kinds of ``KINDS``, then ``term`` (to be removed) and
    ``general`` (to be generalised).  NULL and empty texts have no spans;
    repeated rows get equal spans.
    """
    path = fresh_dir(docs.sparkSession, "personal-data")
    found_entities(docs).write.parquet(path)  # fixes the row numbers
    found = docs.sparkSession.read.parquet(path)
    path = fresh_dir(docs.sparkSession, "revealing-terms")
    revealing_terms(found).write.parquet(path)
    revealing = docs.sparkSession.read.parquet(path)
    words = found.select("row", F.explode(F.array_distinct(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0)))).alias("word"))
    told = words.withColumn("term", F.xxhash64(F.lower("word"))).join(revealing, "term").groupBy("row").agg(
        F.collect_list("word").alias("words"), F.collect_list(F.when(F.col("share") < REMOVE_AT, F.col("word"))).alias("general")
    )
    # Terms are letters and digits only, so they stand for themselves in a pattern.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    places = cut_at(F.col("rest"), F.col("pattern"), F.regexp_extract_all("rest", F.col("pattern"), F.lit(0)))
    general = lambda hit: F.array_contains("general", hit["value"])
    more = F.when(F.col("pattern").isNotNull(), F.transform(places, lambda hit: F.struct(
        hit["start"].alias("start"), (general(hit).cast("int") + len(KINDS)).alias("order"), hit["end"].alias("end"),
        F.when(general(hit), TERM_KINDS[1]).otherwise(TERM_KINDS[0]).alias("kind"),
    )).cast(SPAN)).alias("more")
    marked = found.join(told.withColumn("pattern", pattern), "row", "left").select("doc_id", "text_key", "spans", more)
    spans = F.array_sort(F.concat(F.col("spans").cast(SPAN), F.coalesce("more", F.expr(f"cast(array() as {SPAN})"))))
    return marked.select("doc_id", "text_key", spans.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with entities replaced by their kind, revealing terms removed or generalised."""
    marks = lambda span, _: F.when(span["kind"] == TERM_KINDS[0], "").when(span["kind"] == TERM_KINDS[1], "[word]").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
    return replaced(text, spans, marks)


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``; NULL texts stay NULL."""
    spans = personal_spans(docs).dropDuplicates(["doc_id", "text_key"]).select(
        F.struct("doc_id", "text_key").alias("_private_row"), F.col("spans").alias("_private_spans")
    )
    keyed = docs.withColumn("_private_row", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return keyed.join(spans, "_private_row").withColumn("text", sanitised(F.col("text"), F.col("_private_spans"))).select(*docs.columns)


def personal_data_counts(docs: DataFrame) -> DataFrame:
    """Per document: matches by kind, digest of the base spans, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["order"] < len(KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_spans(docs).select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
