"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int, max_labels: int = 1000) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, and never much more, chosen by a hash of
    ``key`` so that a re-run picks the same rows.

    Labels with fewer rows are taken whole; rows whose key or label is null are left out. Of more than
    ``max_labels`` labels, as mistyped ones can add up to, only the most frequent are taken, which bounds the
    sample. Counting reads only the two columns; the shares that it gives are broadcast, so no row is shuffled.
    The result has every column of ``rows``.
    """
    labelled = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = labelled.groupBy(F.col(label).alias("of")).agg(F.count(F.lit(1)).alias("n"))
    share = (F.lit(_STEPS * per_label) / F.col("n")).alias("share")
    shares = counts.orderBy(F.col("n").desc(), "of").limit(max_labels).select("of", share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), labelled[key]), F.lit(_STEPS))
    return labelled.join(F.broadcast(shares), (labelled[label] == shares["of"]) & (draw <= shares["share"]), "left_semi")
