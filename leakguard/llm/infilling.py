"""Rearrange documents so that a model learns to fill in their middle.

A document is cut in three at two places, markers are put before the parts, and
the parts change places within one buffer: two neighbouring blocks are exchanged
by reversing each and then both together.  The same exchange run backwards gives
back the exact text.

The cuts and the form depend on doc_id and seed only, so a rerun or a recomputed
partition gives the same result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.text import whole_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
REARRANGED_PCT = 90
SUFFIX_FIRST_PCT = 20


def exchange(buffer: bytearray, first: int, second: int, end: int) -> None:
    """Let the block from ``second`` to ``end`` change places with the one from ``first`` to ``second``."""
    for i, j in ((first, second), (second, end), (first, end)):
        part = buffer[i:j]
        part.reverse()
        buffer[i:j] = part


def rearranged(text: str, form: str, prefix_chars: int, middle_chars: int) -> str:
    """The text in the given form: ``plain`` as it is, ``psm`` middle last, ``spm`` suffix first and middle last."""
    if form == "plain":
        return text
    buffer = bytearray(text.encode())
    cut = len(text[:prefix_chars].encode())
    end = cut + len(text[prefix_chars : prefix_chars + middle_chars].encode())
    buffer[end:end] = SUFFIX
    buffer[cut:cut] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = cut + len(PREFIX), end + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return buffer.decode()


def restored(output: str, form: str) -> str:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    if form == "psm":
        exchange(buffer, suffix, middle, len(buffer))
    else:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    for marker in (SUFFIX, MIDDLE, PREFIX):  # from back to front
        at = buffer.index(marker)
        del buffer[at : at + len(marker)]
    return buffer.decode()


def draw(digest: Column, number: int) -> Column:
    """The ``number``-th group of 8 digits of a hexadecimal digest as a number."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and ``output``, the rearranged text.

    A tenth of the documents stay plain, as do empty texts and those that hold
    a marker; a null text is an empty one.  Of the others, a fifth start with
    their suffix.  Rows that repeat a doc_id are documents of their own, cut
    at places drawn from the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    texts = docs.select("doc_id", whole_text("text").alias("text"), digest.alias("digest")).withColumn("n", F.char_length("text").cast("long"))
    one, other = (draw(F.col("digest"), k) % (F.col("n") + 1) for k in (0, 1))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker.decode()))
    plain = (F.col("n") == 0) | marked | (draw(F.col("digest"), 2) % 100 >= REARRANGED_PCT)
    form = F.when(plain, "plain").when(draw(F.col("digest"), 3) % 100 < SUFFIX_FIRST_PCT, "spm").otherwise("psm")
    cut = texts.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("cut"), F.abs(one - other).alias("between"))

    @F.pandas_udf("string")
    def rearrange(text: pd.Series, form: pd.Series, cut: pd.Series, between: pd.Series) -> pd.Series:
        return pd.Series([rearranged(*row) for row in zip(text, form, cut, between, strict=True)], dtype=object)

    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", "n", "form",
        F.when(moved, F.col("cut")).alias("prefix_chars"),
        F.when(moved, F.col("between")).alias("middle_chars"),
        rearrange("text", "form", "cut", "between").alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The original texts of rearranged ones."""
    @F.pandas_udf("string")
    def give_back(output: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([restored(*row) for row in zip(output, form, strict=True)], dtype=object)

    return give_back(output, form)


def infilling_listing(docs: DataFrame) -> DataFrame:
    """Cuts and form of every document, with digests of the rearranged text and of the text restored from it."""
    made = fill_in_middle(docs)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
