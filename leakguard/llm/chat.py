"""Turn conversations into token sequences with a mask of what a model should learn to say.

A conversation is written as one text in which control strings mark every turn:

    <|im_start|>role<|im_sep|>text<|im_end|>

It is encoded once.  The tokens' places in the text follow from their lengths,
and binary search finds the tokens of each assistant text.  Control strings are
tokens of their own, so no token lies half inside a text.

A text that holds a control string itself cannot pass for a turn: ``<|`` is
written ``<\\|``, and one more backslash is added where some are there already,
so that every text can be read back exactly.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.keyed import without_keys
from leakguard.llm.packing import WORD_PATTERN
from leakguard.llm.text import whole_text
from leakguard.operators.materialize import cut_lineage

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURNS_PER_PART = 1000
BLOCK_CHARS = 1 << 22
FORMATTED = "conv_id long, part long, ids array<int>, learned array<boolean>"
READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def rendered(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The turns (role, text) as one text, and the byte ranges of what is to be learned, in order."""
    pieces, ranges, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escaped(role)}{BODY}", escaped(text)
        begin = at + len(head.encode())
        at = begin + len(body.encode())
        if role == LEARNED_ROLE:
            ranges.append((begin, at))
        at += len(END)
        pieces += head, body, END
    return "".join(pieces), np.array(ranges, np.int64).reshape(-1, 2)


class ChatEncoding:
    """Token ids of a byte-level vocabulary, with ids of their own after it for the control strings."""

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        first = max(ranks.values()) + 1
        control = {text: first + n for n, text in enumerate((START, BODY, END))}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=control)
        self.lengths = np.zeros(first + len(control), np.int64)
        for token, number in [*ranks.items(), *control.items()]:
            self.lengths[number] = len(token)

    def encode(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the turns, and for each whether it belongs to a text to be learned."""
        text, ranges = rendered(turns)
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        ends = np.cumsum(self.lengths[ids])
        learned = np.zeros(len(ids), bool)
        for first, last in np.searchsorted(ends, ranges, "right"):
            learned[first:last] = True
        return ids, learned

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()


def format_conversations(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids and learning mask of every conversation: conv_id, part, ids, learned.

    ``rows`` has one row per turn (conv_id, turn, role, text).  A null text or
    role is an empty one, rows without a conv_id are one conversation, a turn
    without a number comes first, and repeated rows are turns of their own.
    Turns 0 to 999 are part 0, the next thousand part 1 and so on, so a
    conversation without end is encoded by many tasks; the ids of its rows in
    order are its sequence.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ChatEncoding(ranks_file)

        def row(key: tuple, turns: list[tuple[str, str]]) -> pa.RecordBatch:
            ids, learned = encoding.encode(turns)
            columns = [pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int64()), pa.array([ids], pa.list_(pa.int32())), pa.array([learned], pa.list_(pa.bool_()))]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "ids", "learned"])

        key, turns, size = None, [], 0
        for batch in batches:
            for conv_id, part, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if turns and (key != (conv_id, part) or size > BLOCK_CHARS):
                    yield row(key, turns)
                    turns, size = [], 0
                key = conv_id, part
                turns.append((role, text))
                size += len(text)
        if turns:
            yield row(key, turns)

    turns = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.coalesce("turn", F.lit(0)) / TURNS_PER_PART).alias("part"),
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    in_order = turns.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    return in_order.select("conv_id", "part", "role", "text").mapInArrow(encode, FORMATTED)


def read_conversations(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """What the ids and masks say, one row per conversation, whose rows must follow each other in one partition.

    ``turns_sha256`` is over role, line feed, text and line feed of each turn
    and ``loss_sha256`` over the texts to be learned, both unescaped.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ChatEncoding(ranks_file)
        done: list[dict] = []
        current = None

        def close() -> None:
            conv_id, n_turns, turns, n_learned, learned, n_chars = current
            row = conv_id, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars
            done.append(dict(zip(schema.names, row, strict=True)))

        for batch in batches:
            for conv_id, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("learned"), strict=True):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                if current is None or current[0] != conv_id:
                    if current is not None:
                        close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = encoding.decode(ids)
                current[5] += len(text)
                for turn in text.split(START)[1:]:
                    role, said = turn.removesuffix(END).split(BODY)
                    current[1] += 1
                    current[2].update(f"{unescaped(role)}\n{unescaped(said)}\n".encode())
                edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
                for first, last in edges.reshape(-1, 2).tolist():
                    said = unescaped(encoding.decode(ids[first:last]))
                    current[3] += len(said)
                    current[4].update(said.encode())
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in READ_BACK.split(", "))])
    return formatted.select("conv_id", "ids", "learned").mapInArrow(read, READ_BACK)


def conversation_digests(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Turns, learned text and length of every conversation, read back from its token ids and mask.

    Conversations of one part are read where they were encoded.  The parts of
    longer ones come together in order; a digest takes them one after the other,
    so memory holds one block of turns at a time.
    """
    one_part = F.coalesce("turn", F.lit(0)).between(0, TURNS_PER_PART - 1)
    long_ids = cut_lineage(rows.where(~one_part).select(F.col("conv_id").alias("long_id")).distinct())
    if long_ids.isEmpty():
        return read_conversations(format_conversations(rows, ranks_file), ranks_file)
    is_long = rows["conv_id"].eqNullSafe(long_ids["long_id"])
    short = format_conversations(without_keys(rows, long_ids, is_long), ranks_file)
    parts = format_conversations(rows.join(long_ids, is_long, "left_semi"), ranks_file)
    # A part of many characters has several rows, in order of their place in the task that made them.
    parts = cut_lineage(parts.withColumn("place", F.monotonically_increasing_id()))
    together = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    return read_conversations(short, ranks_file).unionByName(read_conversations(together, ranks_file))
