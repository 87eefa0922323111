"""Filling in missing site categories of traffic records from the labelled ones.

The model is a pair of lookup tables learnt with two aggregates: the most frequent category of
each host (lower-cased, path removed) and of each site (the host's last two labels). A record
without a category takes its host's category, else its site's, else stays unknown. Learning
and applying are joins and aggregates, so they scale with the number of hosts. The lookup tables
are aggregates, so adaptive execution measures their real size before it picks a broadcast or a
sort-merge join; counting them up front would cost a second pass over the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.operators.ranking import top_n_per_group
from batchwise.sources.filesystem import materialize


def host_key(host: str = "host") -> Column:
    """Lower-cased host without any path."""
    return F.lower(F.trim(F.substring_index(F.col(host), "/", 1)))


def site_key(host: str = "host") -> Column:
    """The last two dot-separated labels of the host key, or the whole key."""
    key = host_key(host)
    tail = F.regexp_extract(key, r"([^.]+\.[^.]+)$", 1)
    return F.when(tail != "", tail).otherwise(key)


def is_labelled(category: str = "category") -> Column:
    return F.col(category).isNotNull() & (F.trim(F.col(category)) != "")


def _majority(labelled: DataFrame, key: str) -> DataFrame:
    counts = labelled.groupBy(key, "category").agg(F.count(F.lit(1)).alias("n"))
    best = top_n_per_group(counts.where(F.col(key) != ""), [key],
                           [F.col("n").desc(), F.col("category").asc()], 1)
    return best.select(key, F.col("category").alias(f"{key}_category"))


def learn_categories(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(host model, site model) from the records that carry a category."""
    labelled = records.where(is_labelled()).select(
        host_key().alias("host_key"), site_key().alias("site_key"), "category")
    return _majority(labelled, "host_key"), _majority(labelled, "site_key")


def apply_categories(records: DataFrame, host_model: DataFrame, site_model: DataFrame) -> DataFrame:
    """``records`` with category filled where empty or null, and category_source telling where
    it came from: ``given``, ``host``, ``site`` or ``unknown``.

    Only records that lack a category and name a host are joined to the models. All others, among
    them the many without a host, would only pile up on one join key.
    """
    given = is_labelled()
    open_host = ~given & F.coalesce(F.col("host") != "", F.lit(False))
    settled = records.where(~open_host).select(
        *[F.when(given, F.col(c)).alias(c) if c == "category" else F.col(c) for c in records.columns],
        F.when(given, F.lit("given")).otherwise(F.lit("unknown")).alias("category_source"))
    joined = (records.where(open_host).withColumn("host_key", host_key()).withColumn("site_key", site_key())
              .join(host_model, "host_key", "left").join(site_model, "site_key", "left"))
    source = (F.when(F.col("host_key_category").isNotNull(), F.lit("host"))
              .when(F.col("site_key_category").isNotNull(), F.lit("site"))
              .otherwise(F.lit("unknown")))
    filled = (joined.withColumn("category_source", source)
              .withColumn("category", F.coalesce("host_key_category", "site_key_category"))
              .select(*records.columns, "category_source"))
    return settled.unionByName(filled)


def label_categories(records: DataFrame) -> DataFrame:
    """Learn from the labelled records and fill in the others. The models are stored first: joins that
    read plain tables on both sides are the ones whose hot keys adaptive execution can split."""
    host_model, site_model = (materialize(model, "categories")[0] for model in learn_categories(records))
    return apply_categories(records, host_model, site_model)


def category_traffic_per_day(labelled: DataFrame) -> DataFrame:
    """(day, category, records, up, down, total) per UTC event day and filled category; records
    whose category stayed unknown are grouped under a null category."""
    from batchwise.operators.traffic import event_day

    return (labelled.groupBy(event_day().alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("up_bytes").cast("bigint")).alias("up"),
                 F.sum(F.col("down_bytes").cast("bigint")).alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def holdout_accuracy(records: DataFrame, test_share: int = 5) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on held-out labelled records.

    Every ``test_share``-th labelled record, chosen by a hash of its columns, is held out: the
    model learns from the rest and predicts the held-out ones as if their category were missing.
    The majority-class figure is the share a constant guess of the most common category gets.
    """
    labelled = records.where(is_labelled()).withColumn(
        "_fold", F.pmod(F.xxhash64(*records.columns), F.lit(test_share)))
    train = labelled.where(F.col("_fold") != 0).drop("_fold")
    test = labelled.where(F.col("_fold") == 0).drop("_fold")
    host_model, site_model = learn_categories(train)
    guesses = (test.withColumn("host_key", host_key()).withColumn("site_key", site_key())
               .join(host_model, "host_key", "left")
               .join(site_model, "site_key", "left")
               .select(F.col("category").alias("truth"),
                       F.coalesce("host_key_category", "site_key_category").alias("guess")))
    common = (train.groupBy("category").count()
              .orderBy(F.col("count").desc(), F.col("category")).first())
    score = guesses.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum((F.col("guess") == F.col("truth")).cast("int")).alias("hits"),
        F.sum((F.col("truth") == F.lit(common["category"] if common else None)).cast("int"))
        .alias("majority")).first()
    if not score["total"]:
        return 0.0, 0.0
    return (score["hits"] or 0) / score["total"], (score["majority"] or 0) / score["total"]
