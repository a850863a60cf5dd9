"""Pack tokenised documents into training sequences of a fixed length.

Every partition packs its own documents as they come, with a fixed number of
open windows: a document's full windows are emitted at once, what remains of
it goes to the open window it fits best, and when it fits none the fullest
window is emitted to make room.  The windows still open at the end of the
partitions are merged in groups of neighbouring partitions by laying their
pieces end to end, cut at every full window.

Memory is bounded by the open windows, never by the length of a partition.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.text import whole_text
from leakguard.operators.materialize import cut_lineage

RANKS_FILE = "byte_bpe_50k.tiktoken"
WINDOW_TOKENS = 1024
OPEN_WINDOWS = 128
MERGED_PARTITIONS = 64

# How this vocabulary splits a text into words before merging bytes.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_DOCUMENT = (0).to_bytes(4, "little")
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids and the end-of-document id, as little-endian 32-bit numbers."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_to_numpy(text).astype("<u4").tobytes() + END_OF_DOCUMENT


class Window:
    """Pieces (doc_id, start, doc_tokens, ids) that share a sequence."""

    def __init__(self) -> None:
        self.pieces: list[tuple[int | None, int, int, bytes]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> None:
        self.pieces.append((doc_id, start, doc_tokens, ids))
        self.tokens += len(ids) // 4

    def rows(self, sequence_id: int) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in self.pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, sequence_id, offset
            offset += len(ids) // 4


def pack_online(documents: Iterator[tuple[int | None, bytes]], size: int, most_open: int) -> Iterator[tuple[Window, bool]]:
    """Windows as they are emitted, each with whether it was still open at the end."""
    open_windows: list[tuple[int, int, Window]] = []  # by free tokens, then age
    age = 0
    for doc_id, ids in documents:
        total, start = len(ids) // 4, 0
        while total - start >= size:
            full = Window()
            full.add(doc_id, start, total, ids[4 * start : 4 * (start + size)])
            yield full, False
            start += size
        if start == total:
            continue
        best = bisect_left(open_windows, (total - start,))
        if best < len(open_windows):
            free, born, window = open_windows.pop(best)
        else:
            if len(open_windows) == most_open:
                yield open_windows.pop(0)[2], False
            age += 1
            free, born, window = size, age, Window()
        window.add(doc_id, start, total, ids[4 * start :])
        if window.tokens == size:
            yield window, False
        else:
            insort(open_windows, (size - window.tokens, born, window))
    for _, _, window in open_windows:
        yield window, True


def lay_end_to_end(pieces: Iterator[tuple[int | None, int, int, bytes]], size: int) -> Iterator[Window]:
    """Pieces in order, cut wherever a window is full; only the last window may have room left."""
    window = Window()
    for doc_id, start, doc_tokens, ids in pieces:
        while ids:
            part = ids[: 4 * (size - window.tokens)]
            window.add(doc_id, start, doc_tokens, part)
            start, ids = start + len(part) // 4, ids[len(part) :]
            if window.tokens == size:
                yield window
                window = Window()
    if window.tokens:
        yield window


def pack_documents(docs: DataFrame, ranks: str, size: int = WINDOW_TOKENS, most_open: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``start`` counts the document's ids before the piece and ``offset`` those
    before it in its sequence; pieces of a document that share a sequence lie
    apart only if other pieces lie between.  A null or empty text is the
    end-of-document id alone.  Rows that repeat a doc_id are documents of
    their own.  An empty table gives no pieces.
    """
    columns = PIECE.replace(" long", "").split(", ")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, partition = document_encoder(ranks), TaskContext.get().partitionId()

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    yield (None if pd.isna(doc_id) else int(doc_id)), encode(text)

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[*columns, "ids"])
            return out.astype({"doc_id": "Int64"}).assign(partition=partition)

        rows: list[tuple] = []
        for number, (window, is_open) in enumerate(pack_online(documents(), size, most_open)):
            own = window.rows((partition << 32) + number)
            if is_open:  # these alone carry their ids on
                rows += [(*row, piece[3]) for row, piece in zip(own, window.pieces, strict=True)]
            else:
                rows += [(*row, None) for row in own]
            if len(rows) >= 10_000:
                yield frame(rows)
                rows = []
        if rows:
            yield frame(rows)

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["sequence_id", "offset"])
        ids = left["doc_id"].astype("Int64")
        pieces = zip([None if pd.isna(i) else int(i) for i in ids], left["start"], left["doc_tokens"], left["ids"], strict=True)
        first = (1 << 62) + int(left["sequence_id"].iloc[0])
        rows = [row for n, window in enumerate(lay_end_to_end(pieces, size)) for row in window.rows(first + n)]
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    packed = cut_lineage(texts.mapInPandas(pack, PIECE + ", ids binary, partition long"))
    leftover = packed.where("ids is not null").withColumn("merged", F.floor(F.col("partition") / MERGED_PARTITIONS))
    return packed.where("ids is null").select(*columns).unionByName(leftover.groupBy("merged").applyInPandas(merge, PIECE))
