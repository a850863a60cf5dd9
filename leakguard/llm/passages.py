"""Remove long passages that occur more than once in a corpus, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else.  Such strings are found in three steps:

* Every window of ``length`` bytes names an anchor: the 32-byte string within
  it whose hash is smallest.  Equal windows name equal anchors, so windows
  whose anchor occurs once in the corpus are settled.  There is about one
  anchor for half a window, and only anchors are shuffled.
* The passages around equal anchors are brought together in shards of bounded
  size.  Each shard sorts all its suffixes by Larsson-Sadakane refinement:
  ranks by the first 8 bytes are refined to 16, 32, ... 256 bytes, looking
  only at suffixes that are not yet told apart.  Two windows with equal ranks
  at their start and at their end are equal.
* An anchor with more passages than fit one shard is split over several, and
  the sorted window hashes of these shards are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.keyed import join_per_key, without_keys
from leakguard.llm.stored import stored
from leakguard.llm.text import whole_text
from leakguard.operators.materialize import cut_lineage

LENGTH = 400
GRAM = 32
BLOCK = 1 << 24  # positions in a block take the low 24 bits of a key
SHARD_PASSAGES = 5_000
MERGED_HASHES = 2_000_000
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
MIXED_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[4]
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, last window) of each anchor of ``data``; every window has one anchor."""
    found = []
    for base in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[base : base + BLOCK + length - 1]
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        n = len(part) - GRAM + 1
        h = mixed(sum(eight[8 * i : 8 * i + n] * ODD[i] for i in range(GRAM // 8)))
        place = np.uint64(BLOCK * 2 - 1)
        least, wide, width = (h & ~place) | np.arange(n, dtype=np.uint64), 1, length - GRAM + 1
        while wide * 2 <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        windows = len(part) - length + 1
        at = np.minimum(least[:windows], least[width - wide : width - wide + windows]) & place
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        found.append((h[at[first]].view(np.int64), base + first, base + np.r_[first[1:], windows] - 1))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def equal_windows(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A number for each window start, equal where the windows are; ``length`` lies between 256 and 512."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).tobytes()
    _, rank = np.unique(np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64), return_inverse=True)
    # A rank is the place of its first suffix in sorted order: suffixes told apart later fit between.
    size = np.bincount(rank)
    rank, depth = (np.cumsum(size) - size)[rank], 8
    while depth < 256:
        open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        after = open_ + depth
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[open_] * np.int64(n + 1) + follow
        order = np.argsort(key)
        key = key[order]
        group, at = key // (n + 1), np.arange(len(key))
        new = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], at, 0))
        start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], at, 0))
        rank[open_[order]] = group + new - start
        depth *= 2
    return rank[starts] * np.int64(n) + rank[starts + length - depth]


def window_hashes(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """64-bit polynomial hash of each window."""
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(text), ODD[0])])
    total = np.cumsum(np.r_[np.uint64(0), MIXED_BYTES[text] * power[:-1]])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(text), np.uint64(pow(int(ODD[0]), -1, 1 << 64)))])
    return mixed((total[starts + length] - total[starts]) * inverse[starts])


def ranges(doc_id: np.ndarray, start: np.ndarray, length: int = LENGTH) -> pd.DataFrame:
    """(doc_id, start, end) of the bytes that windows cover, overlapping windows in one row."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    first = np.flatnonzero(np.r_[True, (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + length)]) if len(start) else start
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    return pd.DataFrame({"doc_id": doc_id[first], "start": start[first], "end": start[last] + length})


def compare_shard(passages: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Repeated ranges of a shard's passages, and the window hashes of those whose anchor has other shards."""
    sizes = passages["passage"].map(len).to_numpy()
    text = np.frombuffer(b"".join(passages["passage"]), np.uint8)
    begins = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    of = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = begins[of] + offset
    _, same, times = np.unique(equal_windows(text, starts, length), return_inverse=True, return_counts=True)
    repeated = times[same] > 1
    doc_id, start = passages["doc_id"].to_numpy()[of], passages["first"].to_numpy()[of] + offset
    out = [ranges(doc_id[repeated], start[repeated], length).assign(part=None, hashes=None, doc_ids=None, starts=None)]
    split = passages["parts"].to_numpy()[of] > 1
    if split.any():
        h = window_hashes(text, starts[split], length)
        order = np.argsort(h)
        h, d, s = h[order], doc_id[split][order], start[split][order]
        many = int(passages["merge_parts"].iloc[0])
        part = ((h >> np.uint64(32)) * np.uint64(many)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(many + 1, dtype=np.uint64))
        rows = [(p, *(a[i:j].tobytes() for a in (h, d.astype(np.int64), s.astype(np.int64)))) for p, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i]
        out.append(pd.DataFrame(rows, columns=["part", "hashes", "doc_ids", "starts"]).assign(doc_id=None, start=None, end=None))
    return pd.concat([o for o in out if len(o)] or out[:1])[["doc_id", "start", "end", "part", "hashes", "doc_ids", "starts"]]


def merge_shards(lists: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Ranges whose window hashes occur in another shard's sorted list too."""
    columns = [[np.frombuffer(x, dtype) for x in lists[c]] for c, dtype in (("hashes", np.uint64), ("doc_ids", np.int64), ("starts", np.int64))]
    merged = np.sort(np.concatenate([np.unique(h) for h in columns[0]]))
    found = [np.searchsorted(merged, h, "right") - np.searchsorted(merged, h, "left") > 1 for h in columns[0]]
    doc_id, start = (np.concatenate([a[f] for a, f in zip(column, found, strict=True)]) for column in columns[1:])
    return ranges(doc_id, start, length)


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, end) of repeated bytes in documents with different texts; ranges may overlap."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(text.encode(), length) for text in batch["text"]]
            h, first, last = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pd.DataFrame({"h": h, "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]), "first": first, "last": last})

    texts = docs.select("doc_id", whole_text("text").alias("text")).where(F.octet_length("text") >= length)
    entries = stored(texts.mapInPandas(find, "h long, doc_id long, first long, last long"))
    again = cut_lineage(entries.groupBy("h").agg(F.count(F.lit(1)).alias("times")).where("times > 1"))

    def cut_out(wanted: DataFrame, *columns: str) -> DataFrame:
        """The passages of ``wanted`` (doc_id, first, last, ...), read from the texts."""
        by_doc = cut_lineage(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", *columns)).alias("w")))
        # The lists grow with their documents, so they are not broadcast: both sides meet by doc_id.
        listed = texts.join(by_doc, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("w").alias("w"))
        passage = F.substring("text", (F.col("w.first") + 1).cast("int"), (F.col("w.last") - F.col("w.first") + length).cast("int"))
        return listed.select("doc_id", "w.*", passage.alias("passage"))

    shared = join_per_key(entries, again, "h", "times")
    same = stored(cut_out(shared, "h").select("h", "doc_id", "first", "last", F.md5("passage").alias("digest")))
    # Equal passages are repeated throughout; one of them stands for all in the comparison with others.
    kinds = stored(same.groupBy("h", "digest").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "first", "last")).alias("p")))
    whole = join_per_key(same, kinds.where("times > 1").select("digest", "times").groupBy("digest").agg(F.sum("times").alias("times")), "digest", "times")
    whole = whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    per_anchor = cut_lineage(kinds.groupBy("h").agg(F.count(F.lit(1)).alias("n_kinds")).where("n_kinds > 1"))
    n_passages, n_split = per_anchor.agg(F.sum("n_kinds"), F.sum(F.when(F.col("n_kinds") > SHARD_PASSAGES, F.col("n_kinds")))).first()
    shards = -(-(n_passages or 1) // SHARD_PASSAGES) * 2
    merge_parts = -(-(n_split or 1) * length // 2 // MERGED_HASHES)
    parts = F.ceil(F.col("n_kinds") / SHARD_PASSAGES)
    routed = join_per_key(kinds, per_anchor, "h", "n_kinds").select(
        "p.*", parts.alias("parts"), F.pmod(F.xxhash64("h", F.pmod(F.xxhash64("digest"), parts)), F.lit(shards)).alias("shard")
    )
    passages = cut_out(routed, "parts", "shard").withColumn("merge_parts", F.lit(merge_parts))
    schema = "doc_id long, start long, end long"
    compared = stored(passages.groupBy("shard").applyInPandas(lambda p: compare_shard(p, length), schema + ", part long, hashes binary, doc_ids binary, starts binary"))
    across = compared.where("part is not null").groupBy("part").applyInPandas(lambda p: merge_shards(p, length), schema)
    return whole.unionByName(compared.where("part is null").select("doc_id", "start", "end")).unionByName(across)


def merged_ranges(spans: Column) -> Column:
    """Sorted (start, end) ranges with those that overlap or touch made one."""
    def step(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        joins = (F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(joins, F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, s))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:bigint,end:bigint>>"), step)


def without_ranges(data: Column, spans: Column) -> Column:
    """Binary ``data`` without the bytes of the merged ranges."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))

    def step(done: Column, s: Column) -> Column:
        piece = F.substring(data, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.struct(s["end"].alias("at"), F.concat(done["kept"], piece).alias("kept"))

    def rest(done: Column) -> Column:
        return F.concat(done["kept"], F.substring(data, (done["at"] + 1).cast("int"), F.octet_length(data)))

    return F.aggregate(spans, start, step, rest)


def strip_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``removed`` (merged byte ranges) and ``kept``, the bytes that stay.

    Strings are judged on the texts as given.  A null text counts as an empty
    one; a text with a copy is repeated throughout if it has ``length`` bytes.
    Rows that repeat a doc_id are one document, of which one text counts.
    """
    texts = cut_lineage(docs.select("doc_id", F.md5(whole_text("text")).alias("digest")))
    if texts.count() > texts.select("doc_id").distinct().count():
        docs = stored(docs.select("doc_id", "text").dropDuplicates(["doc_id"]))
        texts = cut_lineage(docs.select("doc_id", F.md5(whole_text("text")).alias("digest")))
    classes = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copied = cut_lineage(join_per_key(texts, cut_lineage(classes), "digest", "copies").select(F.col("doc_id").alias("copy_id"), "first_id"))
    later = copied.where("copy_id <> first_id").select("copy_id")
    found = repeated_ranges(without_keys(docs, later, docs["doc_id"] == later["copy_id"]), length)
    by_doc = found.groupBy("doc_id").agg(merged_ranges(F.collect_set(F.struct("start", "end"))).alias("removed"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(1 << 62).alias("end")))
    whole = copied.select(F.col("copy_id").alias("doc_id"), everything.alias("all"))
    marks = cut_lineage(by_doc.join(whole, "doc_id", "full").select("doc_id", F.coalesce("all", "removed").alias("removed"), F.col("all").isNotNull().alias("copied")))
    data = whole_text("text").cast("binary")
    size = F.octet_length("data").cast("long")
    spans = F.when(F.col("copied") & (size < length), F.lit(None)).otherwise(
        F.transform("removed", lambda s: F.struct(s["start"].alias("start"), F.least(s["end"], size).alias("end")))
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    marked = docs.select("doc_id", data.alias("data")).join(marks, "doc_id", "left")
    marked = marked.select("doc_id", size.alias("n_bytes"), "data", F.coalesce(spans, none).alias("removed"))
    return marked.select("doc_id", "n_bytes", "removed", without_ranges(F.col("data"), F.col("removed")).alias("kept"))


def repeats_listing(docs: DataFrame) -> DataFrame:
    """One row per document: bytes, bytes removed, runs removed, and a digest of what is kept."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return strip_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
