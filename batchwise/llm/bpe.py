"""Byte-level BPE encoding and decoding with the merge ranks of a .tiktoken file."""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.llm.pretokens import cut_texts
from batchwise.llm.texts import lists, map_texts

CACHED_PIECES = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, which is also the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PieceEncoder(dict):
    """Piece of text to its token ids, merged when first asked for and then remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        merge = merge_short if len(data) <= 64 else merge_long
        ids = (whole,) if whole is not None else tuple(merge(data, self.ranks))
        self[piece] = ids
        return ids


def merge_short(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join neighbouring parts, lowest rank first and leftmost among equals, until none can be joined."""
    never = len(ranks) + (1 << 40)
    parts = [data[i:i + 1] for i in range(len(data))]
    joins = [ranks.get(data[i:i + 2], never) for i in range(len(data) - 1)]
    while joins and (lowest := min(joins)) < never:
        at = joins.index(lowest)
        parts[at] += parts.pop(at + 1)
        del joins[at]
        if at < len(joins):
            joins[at] = ranks.get(parts[at] + parts[at + 1], never)
        if at:
            joins[at - 1] = ranks.get(parts[at - 1] + parts[at], never)
    return [ranks[part] for part in parts]


def merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same result as ``merge_short`` in n log n steps: the open joins wait in a heap.
    """
    n = len(data)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each byte
    queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
    heapq.heapify(queue)
    alive = [True] * n
    while queue:
        _, left, end = heapq.heappop(queue)
        right = ends[left]
        if not alive[left] or right >= n or ends[right] != end:
            continue  # one of its parts has changed meanwhile
        alive[right] = False
        ends[left] = end
        if end < n:
            before[end] = left
            if (rank := ranks.get(data[left:ends[end]])) is not None:
                heapq.heappush(queue, (rank, left, ends[end]))
        if (ahead := before[left]) >= 0 and (rank := ranks.get(data[ahead:end])) is not None:
            heapq.heappush(queue, (rank, ahead, end))
    return [ranks[data[i:ends[i]]] for i in range(n) if alive[i]]


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(read_ranks(path))


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, ends, decoded) for every row of ``docs`` (doc_id, text).

    ids are the tokens of the whole text, ends the byte offsets at which each of them ends, and decoded
    the bytes that the ids stand for, put together again from the vocabulary. A null or empty text has no
    tokens. Strings that look like control tokens are plain text. ``ranks_path`` must exist on every executor.
    """

    def encode(texts: list[str]) -> list[pa.Array]:
        encoder, vocabulary = _encoder(ranks_path), _vocabulary(ranks_path)
        ids, ends, decoded = [], [], []
        for pieces in cut_texts(texts):
            own: list[int] = []
            for tokens in map(encoder.__getitem__, pieces):
                own += tokens
            parts = [vocabulary[i] for i in own]
            ids.append(np.array(own, np.int32))
            ends.append(np.cumsum(np.fromiter(map(len, parts), np.int32, len(parts)), dtype=np.int32))
            decoded.append(b"".join(parts))
        return [lists(ids), lists(ends), pa.array(decoded, pa.binary())]

    return map_texts(docs, "ids array<int>, ends array<int>, decoded binary", encode)


def decode_column(ranks_path: str, ids: Column) -> Column:
    """The bytes that the token ids stand for; null ids give null. An id without a token fails."""

    def decode(rows: pd.Series) -> pd.Series:
        tokens = _vocabulary(ranks_path)
        return pd.Series([None if row is None else b"".join(map(tokens.__getitem__, row.tolist())) for row in rows])

    return F.pandas_udf(decode, "binary")(ids)
