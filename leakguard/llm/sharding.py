"""Cut a corpus into shards of near equal bytes, equal texts together where they fit.

Texts are hashed into a fixed number of ordered buckets, so equal texts share
a bucket.  Copies that together are large beside an even share of the bytes
would make one shard larger than the others; they are dealt out over all
buckets by doc_id instead.  A shard is a run of whole buckets.  The smallest capacity with
which a given number of shards holds all buckets is found by binary search;
whether a capacity suffices is checked by filling shards greedily.  The table
is then cut there, each cut as close to an even share as that capacity allows.

Only the sizes of the buckets, 65,536 numbers for a corpus of any size, leave
the cluster, and the hashes of the few texts dealt out.  A bucket holds 1/65,536 of the texts, so what it adds to a
shard is negligible beside the shard, unless one text alone is larger.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.keyed import running_total
from leakguard.llm.text import whole_text
from leakguard.operators.materialize import cut_lineage

BUCKET_BITS = 16
COPIES_PER_SHARE = 8  # equal texts stay together if so many such groups fit into an even share


def stored_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.octet_length(whole_text(text)) + 1).cast("long")


def text_bucket(text: str = "text", dealt_out: Sequence[int] = ()) -> Column:
    """Bucket of the text's hash; for hashes in ``dealt_out``, that of a hash of text and doc_id."""
    own = F.xxhash64(whole_text(text))
    if dealt_out:
        own = F.when(own.isin(*dealt_out), F.xxhash64(whole_text(text), "doc_id")).otherwise(own)
    return F.shiftrightunsigned(own, 64 - BUCKET_BITS).cast("int")


def bucket_sizes(docs: DataFrame, text: str, dealt_out: Sequence[int] = ()) -> list[int]:
    measured = docs.select(text_bucket(text, dealt_out).alias("bucket"), stored_size(text).alias("size"))
    sizes = [0] * (1 << BUCKET_BITS)
    for bucket, size in measured.groupBy("bucket").agg(F.sum("size")).collect():  # one row a bucket at most
        sizes[bucket] = size
    return sizes


def large_groups(docs: DataFrame, text: str, sizes: Sequence[int], shards: int) -> list[int]:
    """Hashes of the texts whose copies together exceed an even share's ``COPIES_PER_SHARE``-th part.

    There are fewer than ``shards * COPIES_PER_SHARE`` of them, whatever the table's size.
    """
    most = sum(sizes) / (shards * COPIES_PER_SHARE)
    large = [bucket for bucket, size in enumerate(sizes) if size > most]
    if not large:
        return []
    groups = (
        docs.where(text_bucket(text).isin(*large))
        .groupBy(F.xxhash64(whole_text(text)).alias("hash"))
        .agg(F.sum(stored_size(text)).alias("size"), F.count(F.lit(1)).alias("copies"))
    )
    return [row["hash"] for row in groups.where((F.col("size") > most) & (F.col("copies") > 1)).collect()]


def shards_needed(ends: Sequence[int], capacity: int) -> int:
    """Shards that greedy filling uses; ``ends`` are running totals from 0, no single size above ``capacity``."""
    start = used = 0
    while ends[start] < ends[-1]:
        start = bisect_right(ends, ends[start] + capacity) - 1
        used += 1
    return used


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity with which ``shards`` runs of consecutive sizes hold all of them."""
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """Index at which each shard after the first begins; no shard exceeds the smallest capacity."""
    ends, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    # From the back: where the last 1, 2, ... shards must begin at the earliest.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        goal = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        after = min(bisect_left(ends, goal), len(sizes))
        nearest = after - 1 if after and goal - ends[after - 1] < ends[after] - goal else after
        latest = bisect_right(ends, ends[start] + capacity) - 1
        start = min(max(nearest, earliest[left], start), latest)
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int, text: str = "text", name: str = "shard") -> DataFrame:
    """Add the shard (0 .. ``shards`` - 1) of every row, without moving any row.

    A null text counts as an empty one.  Equal texts share a shard unless their
    copies are large beside it (see ``COPIES_PER_SHARE``); those are spread by
    doc_id.  An empty table gives an empty table; a column called ``name`` is
    replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    sizes = bucket_sizes(docs, text)
    dealt_out = large_groups(docs, text, sizes, shards)
    if dealt_out:
        sizes = bucket_sizes(docs, text, dealt_out)
    cuts = F.lit(cut_points(sizes, shards)).cast("array<int>")
    bucket = text_bucket(text, dealt_out)
    return docs.withColumn(name, F.size(F.filter(cuts, lambda cut: cut <= bucket)))


def shard_listing(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: its shard and its gapless place there, from 0."""
    sharded = assign_shards(docs, shards).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(whole_text("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.lit(1).alias("one"),
    )
    return running_total(cut_lineage(sharded), "shard", "one", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write every shard to a folder of its own below ``path`` (which must not exist yet)."""
    assign_shards(docs, shards).write.partitionBy("shard").parquet(path)
