"""Find licence texts by a digest of their canonical form.

A text is brought into canonical form (letter case, punctuation, white space,
copyright lines and equivalent spellings no longer count), hashed whole and
joined with the digests of the known licences.  The same is done with each of
its lines, which finds the one-line notices that pages and source files carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.license_texts import known_texts
from leakguard.llm.text import ascii_lower, whole_text

# Spellings and wordings that licence texts use for the same thing, each with the form kept.
EQUIVALENT = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("favour", "favor"),
    ("fulfilment", "fulfillment"),
    ("judgement", "judgment"),
    ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"),
    ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\t\x0b\x0c\r ‐‑–—‘’“”©"
# Words after "copyright" with which licence sentences go on where a line happens to begin there.
NO_HOLDER = (
    "also|and|are|disclaimers?|doctrines|if|in|interests?|is|laws?|licenses?|licences?|like|lines?|holders?|notices?|of|on|or|owners?|"
    "ownership|patent|permissions?|resulting|statements?|those|to|treaty|treaties"
)
# Words that licence sentences hold and lists of holders do not: a long line with one of them stays.
SENTENCE = (
    "any|be|can|condition|conditions|do|following|granted|hereby|if|licence|licences|license|licensed|licenses|may|must|"
    "permission|permitted|provided|redistribute|redistribution|redistributions|shall|should|software|subject|that|this|use|"
    "warranties|warranty|when|where|which|will|work|works|you|your"
)
# A lone "(c)" may also be the third item of a list, so without a year the line must end its paragraph.
COPYRIGHT_LINE = (
    r"(?m)^ *(?:copyright|c) (?:c )?(?:[0-9]{4}|by |the |year|yyyy)[^\n]*$|^ *all rights reserved *$"
    rf"|^ *copyright (?:c |(?!(?:{NO_HOLDER})\b))(?:[^\n]{{1,100}}|(?![^\n]*\b(?:{SENTENCE})\b)[^\n]+)$"
    rf"|^ *c (?:[^\n]{{1,60}}|(?![^\n]*\b(?:{SENTENCE})\b)[^\n]+)$(?=\n *(?:\n|copyright |c |all rights )|\z)"
)


def canonical(text: Column) -> Column:
    """Canonical form with line ends kept: lines hold words with one space between them."""
    plain = F.translate(F.replace(ascii_lower(text), F.lit("©"), F.lit("c ")), PUNCTUATION, " " * len(PUNCTUATION))
    spaced = F.regexp_replace(plain, " {2,}", " ")
    rights = spaced.contains("copyright") | spaced.contains("rights reserved")
    unsigned = F.when(rights, F.regexp_replace(spaced, COPYRIGHT_LINE, "")).otherwise(spaced)
    for variant, kept in EQUIVALENT:
        unsigned = F.replace(unsigned, F.lit(variant), F.lit(kept))
    return unsigned


def digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " ")), 256)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license_id) of each known text; of texts with one canonical form the first id counts."""
    table = spark.createDataFrame(known_texts() if texts is None else texts, "license_id string, text string")
    return table.groupBy(digest(canonical(F.col("text"))).alias("digest")).agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document: doc_id, canonical_sha256, license_id, notices.

    ``license_id`` is the licence that the whole text is, else null; ``notices``
    lists the licences that single lines name, each once, in order of name.  A
    null text counts as an empty one, which is no licence.  The known texts
    are a catalogue that the caller bounds, not data, so their digests travel
    to the documents; no document is moved.
    """
    known = known_licenses(docs.sparkSession, texts)
    by_digest = F.create_map(*[F.lit(x) for row in known.collect() for x in (row["digest"], row["license_id"])])
    lines = F.transform(F.array_distinct(F.split("canonical", "\n")), digest)
    named = F.array_compact(F.transform(lines, lambda line: F.try_element_at(by_digest, line)))
    hashed = docs.select("doc_id", canonical(whole_text("text")).alias("canonical")).select(
        "doc_id",
        digest(F.col("canonical")).alias("canonical_sha256"),
        F.array_sort(F.array_distinct(named)).alias("notices"),
    )
    known = F.broadcast(known.withColumnRenamed("digest", "canonical_sha256"))
    return hashed.join(known, "canonical_sha256", "left").select("doc_id", "canonical_sha256", "license_id", "notices")
