"""Running a Python function over the texts of a table, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 256


def map_texts(docs: DataFrame, fields: str, make: Callable[[list[str]], list[pa.Array]]) -> DataFrame:
    """(doc_id, ``fields``) for every row of ``docs``; ``make`` gives the columns for a list of texts.

    Null texts are passed as empty ones. Results leave the task every ``ROWS`` rows, so its memory
    follows these and not the size of Spark's batches.
    """
    names = ["doc_id", *(field.split()[0] for field in fields.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.record_batch([part.column(0), *make([t or "" for t in part.column(1).to_pylist()])], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {fields}")


def lists(rows: list, values: pa.Array | None = None) -> pa.ListArray:
    """A column of lists, from one array per row, or from the rows' lengths and all ``values`` end to end."""
    lengths = rows if values is not None else [len(row) for row in rows]
    if values is None:
        values = pa.array(np.concatenate(rows))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), values)


def counted(rows: list[dict], kind: pa.DataType) -> pa.ListArray:
    """A column of (piece, times) lists from one dictionary per row."""
    pieces = pa.array([piece for row in rows for piece in row], kind)
    times = pa.array([n for row in rows for n in row.values()], pa.int32())
    return lists([len(row) for row in rows], pa.StructArray.from_arrays([pieces, times], ["piece", "times"]))
