"""Mix sources to target weights along a time-varying curriculum.

Every source has a share of the mix and a ramp: its rate of use rises or falls
linearly over training.  The integral of that rate is the share of the
source's words wanted up to a point in time; its inverse gives each document,
placed by the words of its source before it, a position between 0 and 1.
Sorting by position yields the training order.

A source that is wanted more often than it has words is repeated, up to
``MOST_COPIES`` times; what it cannot give is shared out among the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.llm.keyed import join_per_key, running_total
from leakguard.llm.text import free_name, whole_text, word_count
from leakguard.operators.materialize import cut_lineage

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
RAMP_PER_WEIGHT = 0.5  # sources above the middle weight come in late, those below fade out


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` and ``ramp`` to a table of one row per source (``key``, ``source_size``).

    Sources take the weights 1, 2, 3, 1, ... in code-point order, the null
    source last, and share the total of all sizes by weight; none gets more
    than ``most_copies`` times its own size.  With ``limit = most_copies *
    source_size``, a source is held at its limit when an even share of what is
    left, after all sources with a smaller limit per weight, still exceeds it.
    The windows run over one row per source, never over documents.
    """
    numbered = Window.orderBy(F.col("key") == "", "key")
    by_room = Window.orderBy("room", "key")
    table = (
        sources.withColumn("weight", F.get(F.lit(list(WEIGHTS)), (F.row_number().over(numbered) - 1) % len(WEIGHTS)))
        .withColumn("limit", F.col("source_size") * most_copies)
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
    )
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    table = table.withColumn("level", left / F.sum("weight").over(onward))
    held = F.col("level") >= F.col("room")
    # The level of the first source not held is what every later one gets per unit of weight.
    level = F.min(F.when(~held, F.struct("room", "key", "level"))).over(Window.partitionBy())["level"]
    middle = sorted(WEIGHTS)[len(WEIGHTS) // 2]
    return table.select(
        "key",
        "source_size",
        "n_docs",
        F.when(held, F.col("limit").cast("double")).otherwise(level * F.col("weight")).alias("target"),
        ((F.col("weight") - middle) * RAMP_PER_WEIGHT).cast("double").alias("ramp"),
    )


def position_of(share: Column, ramp: Column) -> Column:
    """When a source whose rate is ``1 + ramp * (2t - 1)`` has given ``share`` of its words.

    The integral of the rate is ``(1 - ramp) t + ramp t^2``; this is its inverse.
    """
    start = 1 - ramp
    root = start + F.sqrt(start * start + 4 * ramp * share)
    return F.when(root > 0, 2 * share / root).otherwise(F.lit(0.0))


def plan_mix(docs: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per document: doc_id, source, digest of the text, size, source_size, target, and ``uses``.

    ``uses`` lists each time the mix takes the document: (copy, words,
    position).  A source's documents are taken in a fixed pseudo-random order,
    again from the start when all are used, until its target is met to the
    word; the document at which that happens gives only the words still
    wanted.  Null texts have no words and are never taken.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            "source",
            # One key for each source, not null, with the null source apart from an empty one.
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
            F.md5(whole_text("text")).alias("digest"),
            word_count(whole_text("text")).alias("size"),
        )
    )
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = cut_lineage(source_targets(sources, most_copies))
    placed = running_total(sized, "key", "size", ["doc_id", "size", "digest"], "before")
    placed = join_per_key(cut_lineage(placed), targets, "key", "n_docs")

    def use(copy: Column) -> Column:
        start = copy * F.col("source_size") + F.col("before")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        return F.struct(
            copy.alias("copy"),
            taken.alias("words"),
            position_of(F.least((start + taken / 2) / F.greatest("target", F.lit(1.0)), F.lit(1.0)), F.col("ramp")).alias("position"),
        )

    copies = F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), use)
    return placed.select(
        "doc_id", "source", "digest", "size", "source_size", "target", F.filter(copies, lambda u: u["words"] > 0).alias("uses")
    )


def mix_listing(docs: DataFrame) -> DataFrame:
    """One row per document with the words the mix takes of it, in order of first use, unused ones last."""
    planned = plan_mix(docs)
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]).alias("taken"),
        F.get("uses", F.lit(0))["position"].alias("position"),
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: whole documents in training order, repeated as often as the mix takes them.

    A use of less than half of a document is left out, so the end of a
    source's target rounds to whole documents.  Columns are unchanged.  Rows
    are told apart by doc_id, which may be null, source and text; where all
    three are equal, one row stands for the others.  An empty table, or one
    without words, gives no rows.
    """
    planned = cut_lineage(plan_mix(docs).select("doc_id", "source", "digest", "size", "uses"))
    digest, position = free_name(docs, "_digest"), free_name(docs, "_position")
    rows = docs.withColumn(digest, F.md5(whole_text("text")))
    if planned.count() > planned.select("doc_id", "source", "digest").distinct().count():
        rows = rows.dropDuplicates(["doc_id", "source", digest])
    wanted = (
        planned.select("doc_id", "source", "digest", "size", F.explode("uses").alias("use"))
        .where(F.col("use.words") * 2 >= F.col("size"))
        .select(
            F.col("doc_id").alias("wanted_id"), F.col("source").alias("wanted_source"), F.col("digest").alias("wanted_digest"), F.col("use.position").alias(position)
        )
    )
    same = (
        rows["doc_id"].eqNullSafe(wanted["wanted_id"])
        & rows["source"].eqNullSafe(wanted["wanted_source"])
        & (rows[digest] == wanted["wanted_digest"])
    )
    return rows.join(wanted, same).select(*[rows[c] for c in docs.columns], wanted[position]).sort(position).drop(position)
