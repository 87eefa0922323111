"""Token counts of documents without tokenising them.

A tokenizer encodes each pre-token on its own, so its number of tokens depends on nothing else. Every
distinct pre-token of the corpus is encoded once; a document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchwise.llm.pretokens import cut_texts
from batchwise.llm.texts import counted, map_texts
from batchwise.llm.vocabulary import count_pieces, most_frequent
from batchwise.sources.filesystem import materialize


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def special_strings(path: str) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they stand."""
    with open(path, encoding="utf-8") as file:
        return [token["content"] for token in json.load(file)["added_tokens"]]


def cut_around(texts: list[str], specials: list[str]) -> Iterator[list[str]]:
    """The pre-tokens of each text, with every special string as one of them."""
    if not specials:
        yield from cut_texts(texts)
        return
    found = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")
    parts = [found.split(text) for text in texts]  # plain and special strings in turn
    cut = cut_texts([plain for own in parts for plain in own[::2]])
    for own in parts:
        pieces = next(cut)
        for special in own[1::2]:
            pieces = [*pieces, special, *next(cut)]
        yield pieces


def count_tokens(docs: DataFrame, tokenizer_path: str, *, limit: int = 1024, frequent: int = 300_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``; null texts count as empty.

    For tokenizers with byte-level pre-tokens and no normalizer. Special strings in a text are one
    token each; none are added. ``frequent`` pre-tokens go to every task, the others are joined.
    over_limit tells whether n_tokens exceeds ``limit``. ``tokenizer_path`` must exist on every executor.
    """
    specials = special_strings(tokenizer_path)

    def cut(texts):
        return cut_around(texts, specials)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coded = _tokenizer(tokenizer_path).encode_batch_fast(batch["piece"].tolist(), add_special_tokens=False)
            yield batch.assign(tokens=[len(c) for c in coded])

    lengths, _ = materialize(count_pieces(docs, cut).mapInPandas(encode, "piece string, n bigint, tokens int"), "lengths")
    common = docs.sparkSession.sparkContext.broadcast(
        {r["piece"]: r["tokens"] for r in most_frequent(lengths, frequent).select("piece", "tokens").toLocalIterator()})

    def look_up(texts: list[str]) -> list[pa.Array]:
        known, totals, rare = common.value, [], []
        for pieces in cut(texts):
            own = Counter(pieces)
            totals.append(sum(known.get(piece, 0) * n for piece, n in own.items()))
            rare.append({piece: n for piece, n in own.items() if piece not in known})
        return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals, pa.int64()), counted(rare, pa.string())]

    rows, _ = materialize(map_texts(docs, "n_bytes bigint, common bigint, rare array<struct<piece:string,times:int>>", look_up)
                          .withColumn("row", F.monotonically_increasing_id()), "token-rows")
    rare = (rows.select("row", F.inline("rare")).join(lengths.select("piece", "tokens"), "piece")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more")))
    total = F.col("common") + F.coalesce("more", F.lit(0))
    return (rows.select("row", "doc_id", "n_bytes", "common").join(rare, "row", "left")
            .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")))
