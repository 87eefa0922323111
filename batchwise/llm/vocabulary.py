"""Counting the pieces (words, pre-tokens) of a corpus, and looking them up again per document.

A corpus has more distinct pieces than any machine should hold. A fixed number of the most frequent
ones make up most of the text; they go to every task as a plain dictionary. The rest are looked up
with a join. No join key is then frequent, and nothing is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import ROWS

Cut = Callable[[list[str]], Iterable[list]]


def count_pieces(docs: DataFrame, cut: Cut, kind: str = "string", at_once: int = 300_000) -> DataFrame:
    """(piece, n): how often each piece occurs in the ``text`` of all rows.

    ``cut`` gives the pieces of each text, as ``kind`` values. Tasks count on their own first and
    pass on what they have whenever they hold ``at_once`` distinct pieces. Null texts are empty.
    """
    arrow = pa.string() if kind == "string" else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for pieces in cut([t or "" for t in batch.column(0).slice(start, ROWS).to_pylist()]):
                    seen.update(pieces)
                if len(seen) >= at_once:
                    yield table(seen)
                    seen = Counter()
        yield table(seen)

    def table(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), arrow), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    return docs.select("text").mapInArrow(run, f"piece {kind}, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent pieces; equal counts in the order of the pieces."""
    return counts.orderBy(F.desc("n"), "piece").limit(size)
