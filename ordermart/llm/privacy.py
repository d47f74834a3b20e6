"""Personal data in texts, and the words around it that would still give it away.

Addresses and numbers are found by their form. Each is then an entity to protect: the
corpus tells how strongly the words of its documents point to it, as the share of the entity's
information that a word carries (pointwise mutual information over the information of the
entity itself). Words above one threshold are replaced by a general term, above a higher
one they are removed, wherever they stand in the document. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table, stored, unused

#: Possessive repeats and the look-behinds keep long runs of one kind of character linear;
#: matches are those of the plain forms.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Kinds in the order in which spans with the same start are listed.
KINDS = (*PATTERNS, "general", "removed")

GENERAL_FROM, REMOVED_FROM = 0.75, 0.95
_WORD = r"[\p{L}\p{N}]{4,}+"
_SPLIT = r"[^\p{L}\p{N}]++"
_SPANS = "array<struct<start: bigint, end: bigint, value: string>>"


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern with start and end in characters: their lengths and those of the text between add up."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        new = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(new)).alias("out"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("value"))
    walked = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("out")), step, lambda x: x["out"])
    return F.when(F.size(matches) > 0, walked).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9; the sum must end in 0."""
    digits = F.split(F.reverse(_digits(value)), "")
    worth = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    # Leading zeros don't change a part's value; what is left has three digits at most.
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.lpad(F.regexp_replace(p, "^0+", ""), 3, "0").between("000", "255")
                             & (F.length(F.regexp_replace(p, "^0+", "")) <= 3)),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def entities(text: Column) -> Column:
    """Personal data in a text: (start, rank of the kind, end, kind, value), in order."""
    return F.array_sort(F.concat(*(_of_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS))))


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    plain = F.lower if kind in ("email", "ip") else _digits
    return F.transform(F.filter(located(text, PATTERNS[kind]), lambda s: _VALID[kind](s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        plain(s["value"]).alias("value")))


def _words(documents: DataFrame) -> DataFrame:
    """(doc, start, end, term) for every word of (doc, text)."""
    matches = F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))
    parts = documents.select("doc", matches.alias("words"), F.split("text", _WORD, -1).alias("gaps")).select(
        "doc", F.posexplode(F.arrays_zip(F.slice("gaps", 1, F.size("words")).alias("gap"), F.col("words").alias("word"))).alias("at", "part"))
    length = F.length("part.word")
    end = F.sum(F.length("part.gap") + length).over(Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return parts.select("doc", end.alias("end"), length.alias("length"), F.lower("part.word").alias("term")).select(
        "doc", (F.col("end") - F.col("length")).alias("start"), "end", "term")


def revealing_words(documents: DataFrame, holders: DataFrame, words: DataFrame) -> DataFrame:
    """(doc, term, share): words that carry at least GENERAL_FROM of the information of an entity in their document.

    With n documents in all, the share is log(n * both / (with entity * with term)) / log(n / with entity).
    It decides alone, also for an entity that occurs once: a name found only there is all the more telling.
    `holders` has (doc, copies, found) for documents with entities, `words` their words."""
    total = documents.count()
    said = holders.select("doc", "copies", F.explode(F.array_distinct(F.transform(
        "found", lambda e: F.concat_ws(":", e["kind"], e["value"])))).alias("entity"))
    # Entities of the same documents have the same revealing words, so that a list of addresses counts as one.
    alike = said.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.bit_xor("doc").alias("group"))
    held = said.join(alike, "entity").select("doc", "copies", "with_entity", "group").distinct().filter(F.col("with_entity") < total)
    pairs = held.join(words.select("doc", "term").distinct(), "doc")
    both = pairs.groupBy("with_entity", "group", "term").agg(F.sum("copies").alias("both"))
    terms = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), _SPLIT))).alias("term"))
    with_term = terms.filter(F.length("term") >= 4).groupBy("term").agg(F.count("*").alias("with_term"))
    share = F.log(total * F.col("both") / (F.col("with_entity") * F.col("with_term"))) / F.log(total / F.col("with_entity"))
    telling = both.join(with_term, "term").select("with_entity", "group", "term", share.alias("share")).filter(F.col("share") >= GENERAL_FROM)
    return pairs.join(telling, ["with_entity", "group", "term"]).groupBy("doc", "term").agg(F.max("share").alias("share"))


def private_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, base, spans): personal data of every document, and with it the words that reveal it.

    Both lists hold (start, rank, end, kind), in order; places count characters, the end is
    exclusive. A null text is empty. Rows with the same doc_id and text get the same spans;
    each row is returned. Other columns are ignored."""
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = documents.withColumn("text_hash", F.xxhash64("text"))
    found = stored(keyed.withColumn("found", entities(F.col("text"))).select(
        "doc_id", "text_hash", F.xxhash64("doc_id", "text_hash").alias("doc"), "found", F.when(F.size("found") > 0, F.col("text")).alias("text")), "entities")
    holders = found.filter(F.col("text").isNotNull()).groupBy("doc").agg(
        F.count("*").alias("copies"), F.first(F.struct("found", "text")).alias("one")).select("doc", "copies", "one.*")
    words = stored(_words(holders), "words")
    removed = F.col("share") >= REMOVED_FROM
    marked = words.join(revealing_words(documents, holders, words), ["doc", "term"]).select(
        "doc", "start", F.when(removed, KINDS.index("removed")).otherwise(KINDS.index("general")).alias("rank"), "end",
        F.when(removed, "removed").otherwise("general").alias("kind"))
    # Words inside an entity go with it.
    spans = marked.unionByName(holders.select("doc", F.explode("found").alias("e")).select("doc", "e.start", "e.rank", "e.end", "e.kind"))
    covered = F.max(F.when(F.col("rank") < len(PATTERNS), F.col("end"))).over(
        Window.partitionBy("doc").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0))
    more = spans.withColumn("covered", covered).filter((F.col("rank") >= len(PATTERNS)) & (F.coalesce("covered", F.lit(0)) <= F.col("start"))).groupBy(
        "doc").agg(F.collect_list(F.struct("start", "rank", "end", "kind")).alias("more"))
    base = F.transform("found", lambda e: e.dropFields("value"))
    return found.join(more, "doc", "left").select("doc_id", "text_hash", base.alias("base"), F.when(F.col("more").isNull(), base).otherwise(
        F.array_sort(F.concat(base, "more"))).alias("spans"))


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with each private span replaced by its kind in square brackets.

    Of spans that overlap, the first counts and hides what they cover together."""
    owner, hashed, listed = (unused(documents, name) for name in ("_owner", "_hash", "_spans"))
    spans = private_spans(documents).groupBy("doc_id", "text_hash").agg(F.first("spans").alias(listed)).select(
        F.col("doc_id").alias(owner), F.col("text_hash").alias(hashed), listed)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    joined = documents.join(spans, F.col("doc_id").cast("long").eqNullSafe(F.col(owner)) & (F.xxhash64(text) == F.col(hashed)), "left")

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            new, F.concat(done["out"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))).otherwise(done["out"]).alias("out"))

    clean = F.aggregate(listed, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")), step,
                        lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, (x["at"] + 1).cast("int"), F.length(text))))
    return joined.withColumn("text", F.when(F.col("text").isNotNull(), clean)).select(documents.columns)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each kind, and where."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return private_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
