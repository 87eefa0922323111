"""Account change log: current version per user, the history of all versions, and merging changes into stored tables.

The current version of a user is the row with the latest ``updated_at``; rows tied on it are
settled by the greatest (name, age, friend) with nulls lowest. That choice is a ``max`` over a
struct, which is associative and commutative: merging changes in any batches, in any order, or
twice gives the same table, and it runs as a partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators.running import with_next
from batchwise.sources.versions import read_latest, write_next

ACCOUNT_COLUMNS = ("user_id", "name", "age", "friend", "updated_at")


def current_accounts(accounts: DataFrame) -> DataFrame:
    """(user_id, name, age, friend, updated_at): one row per user, latest version winning."""
    latest = F.max(F.struct("updated_at", "name", "age", "friend")).alias("v")
    return (accounts.groupBy("user_id").agg(latest)
            .select("user_id", "v.name", "v.age", "v.friend", "v.updated_at"))


def read_current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest stored version of a current-accounts table, or None when there is none."""
    return read_latest(spark, table)


def upsert_accounts(spark: SparkSession, changes: DataFrame, table: str) -> DataFrame:
    """Merge ``changes`` into the stored current-accounts table at ``table``.

    Each merge writes a new version of the table; earlier ones stay for readers that are still using them.
    Returns the new version as read back.
    """
    merged = changes.select(*ACCOUNT_COLUMNS)
    stored = read_latest(spark, table)
    if stored is not None:
        merged = stored.select(*ACCOUNT_COLUMNS).unionByName(merged)
    return write_next(current_accounts(merged).select(*ACCOUNT_COLUMNS), table)


def account_history(changes: DataFrame) -> DataFrame:
    """(user_id, valid_from, valid_to, name, age, friend): what each account said from when until when.

    A version is valid from its ``updated_at`` up to, but not including, that of the user's next version; the latest
    has no end. Rows with equal user and time are one version, settled as in ``current_accounts``.
    """
    settled = F.max(F.struct("name", "age", "friend")).alias("v")
    versions = changes.groupBy("user_id", F.col("updated_at").alias("valid_from")).agg(settled)
    ended = with_next(versions, "user_id", "valid_from", F.to_date("valid_from"), "valid_to")
    return ended.select("user_id", "valid_from", "valid_to", "v.name", "v.age", "v.friend")


def merge_account_history(changes: DataFrame, table: str) -> DataFrame:
    """Merge ``changes`` into the stored history at ``table`` and return its new state as read back.

    Changes may come late, in any order or twice: a late one ends the version before it sooner, a known one adds nothing.
    """
    merged = changes.select(*ACCOUNT_COLUMNS)
    stored = read_latest(changes.sparkSession, table)
    if stored is not None:
        merged = stored.withColumnRenamed("valid_from", "updated_at").select(*ACCOUNT_COLUMNS).unionByName(merged)
    return write_next(account_history(merged), table)
