"""Listing and creating files through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as its path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly under ``path``, sorted."""
    fs, hpath = file_system(spark, path)
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, sorted; empty when ``path`` is missing."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory())


def packed_names(spark: SparkSession) -> str:
    """A pattern of the lower-case names of compressed files, which Spark's text source unpacks as it reads."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = hadoop.io.compress.CompressionCodecFactory.getCodecClasses(conf)
    endings = {hadoop.util.ReflectionUtils.newInstance(codec, conf).getDefaultExtension().lower() for codec in codecs}
    return f"({'|'.join(re.escape(ending) for ending in sorted(endings))})$"


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote the folder ``path`` came to its end."""
    return exists(spark, f"{path}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``."""
    fs, hpath = file_system(spark, path)
    fs.create(hpath, False).close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote earlier in the same run (iteration scratch)."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def materialize(df, label: str):
    """Write ``df`` as Parquet to a fresh folder under the session's shared folder and return
    (the table read back, its path). Unlike ``checkpoint()`` the plan runs once, and the
    written table cuts the lineage, so a lost executor never replays earlier iterations."""
    from batchwise.session import fresh_path

    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path), path


BUCKET_ROWS = 100_000


def materialize_by(df, label: str, key: str):
    """Like ``materialize``, but rows are stored in buckets by ``key``: joins and groupings on it read
    the table in place and only move what it is joined with. Returns (the table, where it is kept);
    ``discard`` takes the latter and removes it. There are as many buckets as shuffle partitions, fewer for small tables."""
    from batchwise.session import fresh_path

    spark = df.sparkSession
    path = fresh_path(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df, rows_path = materialize(df, f"{label}-rows")
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 + df.count() // BUCKET_ROWS)
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
     .option("path", path).saveAsTable(name))
    delete(spark, rows_path)
    return spark.table(name), (name, path)


def discard(spark: SparkSession, stored: tuple[str, str]) -> None:
    """Remove a table that ``materialize_by`` wrote in the same run."""
    name, path = stored
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    delete(spark, path)
