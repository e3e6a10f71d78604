"""Token ids packed into rows of one length, for training without padding waste.

Documents longer than a row are cut into whole rows and a rest; no token is lost
and each segment says where in its document it starts.  Segments are packed by
best-fit decreasing: from the longest to the shortest, each goes to the row with
the least room that still holds it, which a segment tree over the rooms finds.
Tasks pack their own documents, a bounded number of tokens at a time, so nothing
is shuffled.

A packed row holds:

``ids``              the row of the id matrix, little-endian 16- or 32-bit integers, filled up with ``pad_id``
``segment_ends``     cumulative lengths of its segments, from 0
``position_resets``  where in the row token positions start again at 0
``doc_ids``          the document of each segment
``doc_starts``       the token of its document at which each segment starts

Null and empty texts have one segment of no tokens.  Rows that repeat an id are
packed each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from quaylake.llm.tables import read, whole_text

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
#: Tokens that are packed together; a task holds so many in memory.
BLOCK_TOKENS = 4_000_000


class Rooms:
    """Rows by the room they have left; a segment tree finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """A row with the least room of ``needed`` or more, and that room."""
        node = needed + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[node] = 0
            while (node := node >> 1) and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = 0
        return row, room


def best_fit(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """The segments in each row, given their lengths, none over ``row_tokens``."""
    rooms, rows = Rooms(row_tokens), []
    for segment in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if found := rooms.take(lengths[segment]):
            row, room = found
            rows[row].append(segment)
        else:
            row, room = len(rows), row_tokens
            rows.append([segment])
        rooms.put(row, room - lengths[segment])
    return rows


def pack_block(ids: list, tokens: list[np.ndarray], row_tokens: int, pad_id: int) -> dict[str, list]:
    """Packed rows of some documents, as columns."""
    cuts = [(doc, start) for doc, own in enumerate(tokens) for start in range(0, max(len(own), 1), row_tokens)]
    parts = [tokens[doc][start : start + row_tokens] for doc, start in cuts]
    columns: dict[str, list] = {name: [] for name in ("ids", "segment_ends", "position_resets", "doc_ids", "doc_starts")}
    for segments in best_fit([len(part) for part in parts], row_tokens):
        ends = np.cumsum([0, *(len(parts[s]) for s in segments)]).tolist()
        row = np.full(row_tokens, pad_id, parts[segments[0]].dtype)
        row[: ends[-1]] = np.concatenate([parts[s] for s in segments])
        columns["ids"].append(row.tobytes())
        columns["segment_ends"].append(ends)
        columns["position_resets"].append(ends[:-1])
        columns["doc_ids"].append([ids[cuts[s][0]] for s in segments])
        columns["doc_starts"].append([cuts[s][1] for s in segments])
    return columns


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(rank) for t, rank in pairs}, special_tokens={}
    )


def pack(docs: DataFrame, ranks: bytes, row_tokens: int = ROW_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as packed rows of token ids; ``ranks`` is the content of a rank file."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        width = np.uint16 if coder.n_vocab < 1 << 16 else np.uint32
        ids, tokens, size = [], [], 0
        for batch in batches:
            schema = pa.schema({
                "ids": pa.binary(), "segment_ends": pa.list_(pa.int32()), "position_resets": pa.list_(pa.int32()),
                "doc_ids": pa.list_(batch.schema.field("doc_id").type), "doc_starts": pa.list_(pa.int64()),
            })
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                tokens.append(coder.encode_to_numpy(text.as_py(), disallowed_special=()).astype(width))
                size += len(tokens[-1])
                if size >= block_tokens:
                    yield pa.RecordBatch.from_pydict(pack_block(ids, tokens, row_tokens, coder.n_vocab), schema)
                    ids, tokens, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict(pack_block(ids, tokens, row_tokens, coder.n_vocab), schema)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        packed,
        "ids binary, segment_ends array<int>, position_resets array<int>, "
        f"doc_ids array<{id_type}>, doc_starts array<bigint>",
    )


def packed_documents(spark: SparkSession, lake_dir: str, folder: str | None = None) -> DataFrame:
    """All documents as packed rows; the rank file is in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as ranks:
        return pack(read(spark, lake_dir, "documents"), ranks.read())
