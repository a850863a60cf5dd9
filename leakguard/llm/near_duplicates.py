"""Near duplicates by the Jaccard similarity of word 5-grams, found exactly.

Two documents link when their sets of shingles share at least three quarters
of their union.  The join follows from three facts about such a pair:

* At most a quarter of either set is missing from the other.  A document of
  which more than that occurs nowhere else has no partner.  Three eighths of
  all shingles, chosen by hash, suffice to rule most documents out.
* With shingles ordered from rare to frequent, both documents have a common
  shingle in their first quarter (the prefix).  Only prefixes are joined.
* A common shingle late in either order leaves too few to share (positional
  filter), and set sizes differ by a quarter at most (length filter).
* A link leaves at most a seventh of both sizes together unshared.  Parts of
  the sets, chosen by hash, are compared by whether their sizes are even: each
  difference needs a shingle of its own (suffix filter, over fixed parts).

Large groups of near copies share all their rare shingles.  In each group of
documents with a common prefix shingle, all are first compared with one of
them; pairs are formed only between documents that this leaves in different
components and pass all filters inside the join, and each such pair is verified
once.  So groups of near copies grow in proportion to their size, texts that merely
share some sentences form no pairs, and no link between components is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.components import components
from leakguard.llm.keyed import join_per_key, only_keys, without_keys
from leakguard.llm.stored import stored
from leakguard.llm.text import ascii_lower, free_name, let, whole_text, words
from leakguard.operators.materialize import cut_lineage
from leakguard.operators.ranking import global_row_number

WORDS_PER_SHINGLE = 5
LEAST_SHARED_PCT = 75
PARTS = 1024  # enough to tell sets of up to a few thousand shingles apart; larger ones may pass and are verified


def shingles(text: Column) -> Column:
    """Distinct 64-bit hashes of the text's word 5-grams; a shorter text is one shingle, one without words has none."""
    def hashed(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(w) - WORDS_PER_SHINGLE),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS_PER_SHINGLE)]),
        )
        short = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) >= WORDS_PER_SHINGLE, runs).otherwise(short)

    return F.array_distinct(let(words(ascii_lower(text)), hashed))


def prefix_length(n: Column) -> Column:
    """Shingles of which a partner must have at least one: all but the least number it shares, and one more."""
    return n - F.ceil(n * LEAST_SHARED_PCT / 100) + 1


def with_partners(sets: DataFrame, hashes: str, n: str = "n") -> DataFrame:
    """Ids of documents of whose ``hashes`` few enough occur in no other document.

    A hash that was counted once belongs to the document noted beside it, so
    each task sends a frequent hash on as one row.
    """
    tokens = sets.select("doc_id", F.explode(hashes).alias("h"))
    seen = tokens.groupBy("h").agg(F.count(F.lit(1)).alias("df"), F.min("doc_id").alias("doc_id"))
    alone = seen.where("df = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_alone"))
    few = F.coalesce("n_alone", F.lit(0)) < prefix_length(F.col(n))
    return sets.select("doc_id", n).join(alone, "doc_id", "left").where((F.col(n) > 0) & few).select("doc_id")


def prefixes(sets: DataFrame) -> DataFrame:
    """(h, doc_id, n, at) for each prefix shingle that other documents have too; ``at`` is its place, rare first."""
    tokens = sets.select("doc_id", F.explode("hashes").alias("h"))
    shared = tokens.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = tokens.join(shared.hint("shuffle_hash"), "h").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("df", "h"))).alias("ranked"))
    alone = F.col("n") - F.size("ranked")
    return (
        sets.select("doc_id", "n")
        .join(ranked, "doc_id")
        .select("doc_id", "n", alone.alias("alone"), F.posexplode(F.slice("ranked", 1, F.greatest(prefix_length(F.col("n")) - alone, F.lit(0)).cast("int"))))
        .select("col.h", "doc_id", "n", (F.col("alone") + F.col("pos")).alias("at"))
    )


def may_link(n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether sets of these sizes can still share enough when the first shingle they share has these places."""
    most_shared = F.least(n_a - at_a, n_b - at_b)
    return most_shared * (100 + LEAST_SHARED_PCT) >= LEAST_SHARED_PCT * (n_a + n_b)


def odd_parts(hashes: str) -> Column:
    """Which of PARTS parts of the set have an odd number of shingles, as bits of an array of longs."""
    def word(k: int) -> Column:
        def bit(h: Column) -> Column:
            return F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))

        mine = F.filter(hashes, lambda h: F.shiftrightunsigned(h, 6).bitwiseAND(PARTS // 64 - 1) == k)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))

    return F.array(*[word(k) for k in range(PARTS // 64)])


def few_differ(n_a: Column, odd_a: Column, n_b: Column, odd_b: Column) -> Column:
    """Whether so few parts differ that the sets may still link."""
    differ = sum((F.bit_count(odd_a[k].bitwiseXOR(odd_b[k])) for k in range(PARTS // 64)), F.lit(0))
    return differ * (100 + LEAST_SHARED_PCT) <= (100 - LEAST_SHARED_PCT) * (n_a + n_b)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link; each is looked at once."""
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("hashes").alias("hashes_a"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("hashes").alias("hashes_b"))
    both = F.size(F.array_intersect("hashes_a", "hashes_b"))
    linked = both * (100 + LEAST_SHARED_PCT) >= LEAST_SHARED_PCT * (F.col("n_a") + F.col("n_b"))
    return cut_lineage(pairs.distinct().join(of_a, "a").join(of_b, "b").where(linked).select("a", "b"))


def linked_components(sets: DataFrame) -> DataFrame:
    """(node, component) for all documents of ``sets`` (doc_id, n, hashes) that link with another."""
    entries = stored(prefixes(sets))
    # One document of each group, the one with most left to share, is compared with all others.
    centre = entries.groupBy("h").agg(F.max_by(F.struct("doc_id", "n", "at"), F.struct(F.col("n") - F.col("at"), -F.col("doc_id"))).alias("c"), F.count(F.lit(1)).alias("size"))
    centre = cut_lineage(centre.where("size > 1"))
    beside = join_per_key(entries, centre, "h", "size").where(F.col("doc_id") != F.col("c.doc_id"))
    spokes = beside.where(may_link(F.col("n"), F.col("at"), F.col("c.n"), F.col("c.at")))
    links = verified(spokes.select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b")), sets)
    first = cut_lineage(components(links))

    # What is left are pairs across components; a group that lies in one of them needs no more.
    placed = entries.join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = stored(placed)
    sizes = placed.groupBy("h", "component").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least_n"))
    groups = sizes.groupBy("h").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("n_components"), F.min("least_n").alias("least_n"), F.sum("size").alias("size")
    )
    open_groups = cut_lineage(groups.where("n_components > 1"))
    # Documents with too little left to share even with the smallest set of the group can go.
    enough = (F.col("n") - F.col("at")) * (100 + LEAST_SHARED_PCT) >= LEAST_SHARED_PCT * (F.col("n") + F.col("least_n"))
    active = join_per_key(placed, open_groups, "h", "size").where(enough)
    active = stored(active.select("h", "doc_id", "n", "at", "component", "main"))
    odd = stored(sets.join(active.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", odd_parts("hashes").alias("odd")))
    active = active.join(odd, "doc_id")
    minor, other = active.where("component <> main").alias("x"), active.alias("y")
    across = minor.join(
        other,
        (F.col("x.h") == F.col("y.h"))
        & (F.col("x.component") != F.col("y.component"))
        & may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"))
        & few_differ(F.col("x.n"), F.col("x.odd"), F.col("y.n"), F.col("y.odd")),
    ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    more = verified(across, sets)
    if more.isEmpty():
        return first
    return components(links.unionByName(more))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  A text without words has no shingles and links with
    nothing, not even its copies.  Rows that repeat a doc_id are one document,
    of which one text counts.
    """
    texts = cut_lineage(docs.select("doc_id", F.md5(whole_text("text")).alias("digest")))
    if texts.count() > texts.select("doc_id").distinct().count():
        docs = stored(docs.select("doc_id", "text").dropDuplicates(["doc_id"]))
        texts = cut_lineage(docs.select("doc_id", F.md5(whole_text("text")).alias("digest")))
    # Equal texts are compared once, as the document with the smallest id.
    classes = cut_lineage(texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    repeated = join_per_key(texts, classes.where("copies > 1"), "digest", "copies")
    copies = cut_lineage(repeated.where("doc_id <> first_id").select(F.col("doc_id").alias("copy_id")))
    singles = without_keys(docs, copies, docs["doc_id"] == copies["copy_id"])

    found = singles.select("doc_id", shingles(whole_text("text")).alias("all"))
    chosen = F.filter("all", lambda h: F.pmod(h, F.lit(8)) < 3)
    sampled = stored(found.select("doc_id", F.size("all").alias("n"), chosen.alias("chosen")))
    candidates = cut_lineage(with_partners(sampled, "chosen"))
    sets = only_keys(singles, candidates, "doc_id").select("doc_id", shingles(whole_text("text")).alias("hashes"))
    sets = stored(sets.withColumn("n", F.size("hashes")))
    linked = linked_components(sets)

    per_class = (
        classes.join(sampled.select(F.col("doc_id").alias("first_id"), "n"), "first_id")
        .join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("digest", "copies", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return join_per_key(texts, cut_lineage(per_class), "digest", "copies").select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each component, all columns unchanged; rows without a doc_id stay.

    Different texts that share a doc_id are different documents here.
    """
    digest = F.md5(whole_text("text"))
    named = docs.where("doc_id is not null")
    texts = cut_lineage(named.select("doc_id", digest.alias("digest")).distinct())
    gone_id, gone_digest = free_name(docs, "_gone_id"), free_name(docs, "_gone_digest")
    if texts.count() == texts.select("doc_id").distinct().count():
        found = near_duplicate_components(named)
        gone = cut_lineage(found.where("component_id <> doc_id").select(F.col("doc_id").alias(gone_id)))
        return without_keys(docs, gone, docs["doc_id"] == gone[gone_id])
    numbered = global_row_number(texts, [F.col("doc_id").asc(), F.col("digest").asc()], name="number")
    numbered = cut_lineage(numbered.select(F.col("doc_id").alias(gone_id), F.col("digest").alias(gone_digest), "number"))
    renamed = named.join(numbered, (named["doc_id"] == numbered[gone_id]) & (digest == numbered[gone_digest]))
    found = near_duplicate_components(stored(renamed.select(F.col("number").alias("doc_id"), "text")))
    found = found.where("component_id <> doc_id").select(F.col("doc_id").alias("number"))
    gone = cut_lineage(numbered.join(found, "number", "left_semi").select(gone_id, gone_digest))
    return without_keys(docs, gone, (docs["doc_id"] == gone[gone_id]) & (digest == gone[gone_digest]))
