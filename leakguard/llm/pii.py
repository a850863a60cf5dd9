"""Find personal data, and the words that give it away, and take both out of a text.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  Masking them is not enough where a word near them (a name, a handle)
points to the same entity throughout the corpus.  For each word found in one
paragraph with an entity the corpus tells how much uncertainty the word leaves
about which entity is meant, ``-log2 P(entity | word)``.  Words that leave no
more than ``MOST_BITS_LEFT`` are generalised, those that leave none are
removed, wherever in the corpus they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.keyed import only_keys
from leakguard.llm.text import ascii_lower, free_name, let, whole_text
from leakguard.operators.materialize import cut_lineage

# Possessive quantifiers, and starts only where a run of characters starts, keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"  # from the first digit of a run to its last
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

TERM_CHARS = r"\p{L}\p{N}_-"
BETWEEN_TERMS = rf"[^{TERM_CHARS}]++"
PARAGRAPH_END = r"\n[\x20\t\r]*+\n"
LEAST_TEXTS = 3
MOST_BITS_LEFT = 1.0


def occurrences(text: Column, pattern: Column | str) -> Column:
    """Array of (start, end, value) of all matches in order, in characters, end exclusive."""
    def place(pieces: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

        def step(done: Column, match: Column) -> Column:
            start = done["at"] + F.char_length(F.get(pieces, F.size(done["found"])))
            end = start + F.char_length(match)
            one = F.struct(start.alias("start"), end.alias("end"), match.alias("value"))
            return F.struct(end.alias("at"), F.array_append(done["found"], one).alias("found"))

        return F.aggregate(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), nothing, step, lambda done: done["found"])

    return let(F.split(text, pattern), place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def weigh(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), weigh) % 10 == 0


def is_card(value: Column) -> Column:
    number = digits(value)
    return F.when(F.char_length(number).between(13, 19), passes_luhn(number)).otherwise(False)


# Kind, a string that any match contains, the pattern, and what a match must satisfy besides.
KINDS = (
    ("email", "@", EMAIL, lambda v: F.lit(True)),
    ("ip", ".", IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    ("card", "", CARD, is_card),
    ("phone", "+", PHONE, lambda v: F.char_length(digits(v)).between(9, 15)),
)


SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def entities(text: Column) -> Column:
    """Array of (kind, start, end, value) by kind, then start."""
    def of_kind(kind: str, hint: str, pattern: str, holds: Callable[[Column], Column]) -> Column:
        valid = F.filter(occurrences(text, pattern), lambda m: holds(m["value"]))
        named = F.transform(valid, lambda m: F.struct(F.lit(kind), m["start"], m["end"], m["value"])).cast(SPANS)
        return F.when(text.contains(hint), named).otherwise(F.array().cast(SPANS))

    return F.concat(*[of_kind(*each) for each in KINDS])


def distinct_terms(text: Column) -> Column:
    """The words of a text in lower case, each once; parts of e-mail addresses are none."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.split(ascii_lower(outside), BETWEEN_TERMS))


def find_entities(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text, and its entities, stored."""
    text = whole_text("text")
    return cut_lineage(docs.select("doc_id", F.md5(text).alias("digest"), entities(text).alias("found")))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(digest, text) of each different text whose digest is in the stored table ``wanted``."""
    texts = docs.select(F.md5(whole_text("text")).alias("digest"), whole_text("text").alias("text"))
    return only_keys(texts, wanted.select("digest"), "digest").dropDuplicates(["digest"])


def values(spans: Column) -> Column:
    return F.array_distinct(F.transform(spans, lambda s: s["value"]))


def terms_with_entities(found: DataFrame, docs: DataFrame) -> DataFrame:
    """(term, entity, n_with): in how many documents the word shares a paragraph with the entity, stored.

    Only pairs that ``LEAST_TEXTS`` different texts have are listed, so texts
    without an entity that recurs as often are not looked at.
    """
    held = found.select("digest", F.explode(values(F.col("found"))).alias("entity"))
    held = cut_lineage(held.groupBy("digest", "entity").agg(F.count(F.lit(1)).alias("copies")))
    recurring = cut_lineage(held.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS).select("entity"))
    per_text = cut_lineage(
        only_keys(held, recurring, "entity").groupBy("digest").agg(F.max("copies").alias("copies"), F.collect_set("entity").alias("recurring"))
    )
    # No entity reaches over the end of a line, so a paragraph has the same ones alone as within its text.
    paragraphs = texts_of(docs, per_text).join(per_text, "digest").select(
        "digest", "copies", "recurring", F.explode(F.split("text", PARAGRAPH_END)).alias("text")
    )
    pairs = (
        paragraphs.select("digest", "copies", "text", F.explode(F.array_intersect(values(entities(F.col("text"))), "recurring")).alias("entity"))
        .select("digest", "copies", "entity", F.explode(distinct_terms(F.col("text"))).alias("term"))
        .where(F.col("term").rlike(r"\p{L}"))
        .distinct()
    )
    counted = pairs.groupBy("term", "entity").agg(F.count(F.lit(1)).alias("n_texts"), F.sum("copies").alias("n_with"))
    return cut_lineage(counted.where(F.col("n_texts") >= LEAST_TEXTS).select("term", "entity", "n_with"))


def disclosing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """(term, kind) of each word that gives an entity away, stored.

    P(entity | word) is the share of all documents with the word in which it
    shares a paragraph with the entity.
    """
    pairs = terms_with_entities(found, docs)
    every_term = docs.select(F.explode(distinct_terms(whole_text("text"))).alias("term"))
    totals = only_keys(every_term, cut_lineage(pairs.select("term").distinct()), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n_all"))
    bits_left = -F.log2(F.max("n_with") / F.first("n_all"))
    telling = pairs.join(totals, "term").groupBy("term").agg(bits_left.alias("bits_left")).where(F.col("bits_left") <= MOST_BITS_LEFT)
    return cut_lineage(telling.select("term", F.when(F.col("bits_left") > 0, "generalised").otherwise("removed").alias("kind")))


def places_of_terms(telling: DataFrame, docs: DataFrame) -> DataFrame:
    """(digest, kind, start, end) of every occurrence of the words outside entities, in all texts."""
    text = whole_text("text")
    in_texts = docs.select(F.md5(text).alias("digest"), F.explode(distinct_terms(text)).alias("term"))
    in_texts = only_keys(in_texts, telling.select("term"), "term").distinct().join(telling, "term")
    per_text = cut_lineage(in_texts.groupBy("digest", "kind").agg(F.array_join(F.collect_list("term"), "|").alias("terms")))
    # A word has no character with a meaning in patterns; letter case is folded for A-Z only, as in the words.
    pattern = F.concat(F.lit(rf"(?i)(?<![{TERM_CHARS}])(?:"), F.col("terms"), F.lit(rf")(?![{TERM_CHARS}])"))

    def outside(spans: Column) -> Column:
        return F.filter(
            occurrences(F.col("text"), pattern), lambda w: ~F.exists(spans, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
        )

    return (
        texts_of(docs, per_text)
        .join(per_text, "digest")
        .select("digest", "kind", F.explode(let(entities(F.col("text")), outside)).alias("place"))
        .select("digest", "kind", "place.start", "place.end")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``entities`` and ``terms``, arrays of (kind, start, end).

    A null text has neither.  Equal texts get equal spans, whatever their ids.
    """
    found = find_entities(docs)
    places = places_of_terms(disclosing_terms(found, docs), docs)
    by_text = places.groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("terms"))
    bare = F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(cut_lineage(by_text), "digest", "left").select(
        "doc_id", "digest", bare.alias("entities"), F.coalesce("terms", none).alias("terms")
    )


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_listing(docs: DataFrame) -> DataFrame:
    """One row per document: entities counted by kind, a digest of their places, and all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind) for kind, *_ in KINDS],
        F.sha2(listed(F.col("entities")), 256).alias("base_sha256"),
        listed(F.concat("entities", "terms")).alias("spans"),
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or by nothing if it is to be removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[name]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], kept, label).alias("out"))
        )

    by_start = F.array_sort(spans, lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    return F.aggregate(by_start, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data and the words that give it away taken out of their texts."""
    digest = free_name(docs, "_digest")
    spans = free_name(docs, "_spans")
    by_text = find_personal_data(docs).groupBy("digest").agg(F.first(F.concat("entities", "terms")).alias(spans))
    by_text = cut_lineage(by_text.where(F.size(spans) > 0).withColumnRenamed("digest", digest))
    return (
        docs.withColumn(digest, F.md5(whole_text("text")))
        .join(by_text, digest, "left")
        .withColumn("text", F.when(F.col(spans).isNotNull(), redact(F.col("text"), F.col(spans))).otherwise(F.col("text")))
        .select(*docs.columns)
    )
