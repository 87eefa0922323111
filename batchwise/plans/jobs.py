"""Whole jobs: read a table, compute, write files in the job's layout, return the result.

Every job takes the session, the folder of input tables and an output path (a fresh folder
under the session's shared work folder when none is given). Two-step jobs hand over through
files: the second step reads what the first one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from batchwise.functions.records import key_value_line, labelled_line
from batchwise.functions.text import split_last
from batchwise.operators import accounts, friends, index, orders, pages, traffic, words
from batchwise.operators.ranking import check_positive
from batchwise.plans import friends as friend_queries
from batchwise.plans import orders as order_queries
from batchwise.plans.text import corpus
from batchwise.session import fresh_path
from batchwise.sinks import text as sinks
from batchwise.sinks.rejects import set_aside
from batchwise.sources import sequence
from batchwise.sources.filesystem import materialize
from batchwise.sources.tables import read_table
from batchwise.sources.text import parse_key_counts, read_key_counts, read_lines

SALT_MARK = "\x01"


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or fresh_path(spark, label)


# word counts ---------------------------------------------------------------------------------

def word_count_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                   replace: bool = False) -> DataFrame:
    """Count every token of the corpus and write ``word<TAB>n`` lines to one output path.
    An existing path fails the write unless ``replace``."""
    out = _out(spark, out, "word-count")
    counts = words.word_count(corpus(spark, tables_dir))
    sinks.write_key_values(counts, out, "word", "n", replace=replace)
    return read_key_counts(spark, out).withColumnRenamed("key", "word")


def word_count_overwrite_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The word-count job for reruns: earlier output at the path is replaced, never mixed in."""
    return word_count_job(spark, tables_dir, out, replace=True)


def word_count_sharded_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                           shards: int = 3) -> DataFrame:
    """Word counts as exactly ``shards`` text files, each word in one file, files sorted."""
    out = _out(spark, out, "word-count-sharded")
    counts = words.word_count(corpus(spark, tables_dir))
    sinks.write_sharded(counts, out, "word", shards, line=key_value_line("word", "n"))
    return read_key_counts(spark, out).withColumnRenamed("key", "word")


def _parse_salted(lines: DataFrame) -> DataFrame:
    keyed = parse_key_counts(lines)
    word, salt = split_last("key", SALT_MARK)
    checked = keyed.where(F.when(word.isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("salted key without a salt: "), F.col("key")))))
    return checked.select(word.alias("word"), salt.cast("int").alias("salt"), "n")


def skew_salted_count_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                          buckets: int = 3) -> DataFrame:
    """First skew step: ``word\\x01salt<TAB>n`` partial counts written as ``buckets`` shards."""
    out = _out(spark, out, "salted-counts")
    salted = words.salted_partial_counts(corpus(spark, tables_dir), buckets)
    line = F.concat(F.col("word"), F.lit(SALT_MARK), F.col("salt").cast("string"),
                    F.lit("\t"), F.col("n").cast("string"))
    sinks.write_sharded(salted.withColumn("key", F.concat_ws(SALT_MARK, "word", "salt")),
                        out, "key", buckets, line=line)
    return _parse_salted(read_lines(spark, out))


def skew_merge_count_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                         salted_path: str | None = None, buckets: int = 3) -> DataFrame:
    """Second skew step: read the salted partial counts back, merge them per word and write
    ``word<TAB>n`` lines in 3 shards. Runs the first step when no ``salted_path`` is given."""
    if salted_path is None:
        salted_path = fresh_path(spark, "salted-counts")
        skew_salted_count_job(spark, tables_dir, salted_path, buckets)
    out = _out(spark, out, "merged-counts")
    merged = words.merge_salted_counts(_parse_salted(read_lines(spark, salted_path)))
    sinks.write_sharded(merged, out, "word", 3, line=key_value_line("word", "n"))
    return read_key_counts(spark, out).withColumnRenamed("key", "word")


# inverted index ------------------------------------------------------------------------------

TERM_SEPARATOR = "/"


def index_term_count_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """First index step: ``word/doc<TAB>n`` term counts in 3 text shards. ``/`` cannot occur
    in a file base name, so splitting the key at its last ``/`` recovers word and doc."""
    out = _out(spark, out, "term-counts")
    counts = index.term_frequency(index.spread(corpus(spark, tables_dir)))
    keyed = counts.select(index.term_key(TERM_SEPARATOR).alias("key"), "n")
    sinks.write_sharded(keyed, out, "key", 3, line=key_value_line("key", "n"))
    return index.load_postings(read_key_counts(spark, out), separator=TERM_SEPARATOR)


def index_build_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                    term_counts_path: str | None = None) -> DataFrame:
    """Second index step: read the stored term counts and write one
    ``word<TAB>doc->n<TAB>...`` line per word."""
    if term_counts_path is None:
        term_counts_path = fresh_path(spark, "term-counts")
        index_term_count_job(spark, tables_dir, term_counts_path)
    out = _out(spark, out, "index")
    postings = index.load_postings(read_key_counts(spark, term_counts_path), separator=TERM_SEPARATOR)
    built, _ = materialize(index.inverted_index(postings), "inverted-index")
    sinks.write_lines(built, out, index.postings_line("->"))
    return built


def index_term_count_seqfile_job(spark: SparkSession, tables_dir: str,
                                 out: str | None = None) -> DataFrame:
    """First index step, binary variant: term counts stored as a SequenceFile of Text keys
    ``word/doc`` and IntWritable counts; a count beyond 32 bits fails the job."""
    out = _out(spark, out, "term-counts-seq")
    counts = index.term_frequency(index.spread(corpus(spark, tables_dir)))
    sequence.write_sequence_file(counts.select(index.term_key(TERM_SEPARATOR).alias("key"), "n"), out)
    return index.load_postings(sequence.read_sequence_file(spark, out), separator=TERM_SEPARATOR)


def index_build_seqfile_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                            term_counts_path: str | None = None) -> DataFrame:
    """Second index step, binary variant: read the term-count SequenceFile and write the index
    with ``-->`` arrows."""
    if term_counts_path is None:
        term_counts_path = fresh_path(spark, "term-counts-seq")
        index_term_count_seqfile_job(spark, tables_dir, term_counts_path)
    out = _out(spark, out, "index-seq")
    postings = index.load_postings(sequence.read_sequence_file(spark, term_counts_path),
                                   separator=TERM_SEPARATOR)
    built, _ = materialize(index.inverted_index(postings), "inverted-index")
    sinks.write_lines(built, out, index.postings_line("-->"))
    return built


def inverted_index_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index built in two stages through a stored SequenceFile of term counts."""
    return index_build_seqfile_job(spark, tables_dir)


# traffic -------------------------------------------------------------------------------------

def traffic_by_region_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                          on_invalid: str = "fail", rejects_out: str | None = None) -> DataFrame:
    """Parse raw traffic lines, total them per phone and write one folder per home region,
    each sorted by phone, as ``phone<TAB>upFlow=U, downFlow=D, amountFlow=T`` lines.

    The first invalid line fails the job; with ``on_invalid="quarantine"`` the invalid lines are
    written to ``rejects_out`` as (file, line_no, line) instead. A region without phones gets an
    empty folder.
    """
    out = _out(spark, out, "traffic-by-region")
    rows, rejects = traffic.parse_traffic_lines(read_table(spark, tables_dir, "flow_lines"), on_invalid)
    if on_invalid == "quarantine":
        set_aside(rejects, rejects_out)
    prefixes = read_table(spark, tables_dir, "region_prefixes")
    by_region = traffic.assign_region(traffic.traffic_totals(rows, up="up", down="down"), prefixes)
    sinks.write_by_region(by_region, out, line=F.format_string(
        "%s\tupFlow=%s, downFlow=%s, amountFlow=%s", "phone", "up", "down", "total"))
    sinks.fill_missing_regions(spark, out, range(traffic.DEFAULT_REGION + 1))
    written = spark.read.option("lineSep", "\n").text(out)
    pattern = r"(?s)^(.*)\tupFlow=(-?\d+), downFlow=(-?\d+), amountFlow=(-?\d+)\z"
    return written.select(
        F.col("region_id").cast("int").alias("region_id"),
        F.regexp_extract("value", pattern, 1).alias("phone"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("up"),
        F.regexp_extract("value", pattern, 3).cast("bigint").alias("down"),
        F.regexp_extract("value", pattern, 4).cast("bigint").alias("total"))


def dedupe_flow_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store each distinct ``flow_log`` row once as a Parquet table and return it."""
    out = _out(spark, out, "flow-log-clean")
    traffic.dedupe_records(read_table(spark, tables_dir, "flow_log")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def traffic_daily_load_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load ``flow_log`` one arrival day at a time into a table stored by event day and return the
    table: every record as often as the log holds it, with its event_day."""
    out = _out(spark, out, "traffic-by-day")
    records = read_table(spark, tables_dir, "flow_log")
    for row in records.select(traffic.arrival_day().alias("day")).distinct().orderBy("day").toLocalIterator():
        traffic.load_arrival_day(records, row["day"], out)
    schema = StructType([*records.schema.fields, StructField("event_day", DateType()),
                         StructField("arrival_day", DateType())])
    return spark.read.schema(schema).parquet(out).select("event_day", *records.columns)


# pages ---------------------------------------------------------------------------------------

def _request_pages(spark: SparkSession, tables_dir: str, on_invalid: str, rejects_out: str | None):
    rows, rejects = pages.parse_request_lines(read_table(spark, tables_dir, "page_requests"), on_invalid)
    if on_invalid == "quarantine":
        set_aside(rejects, rejects_out)
    return rows.select("page")


def top_pages_job(spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 5,
                  on_invalid: str = "fail", rejects_out: str | None = None) -> DataFrame:
    """The ``n`` most requested pages written as ``page<TAB>n`` lines, in rank order, to one
    file. Invalid lines fail the job (``"fail"``) or are set aside (``"quarantine"``)."""
    check_positive(n)
    out = _out(spark, out, "top-pages")
    best = pages.top_pages(pages.page_views(_request_pages(spark, tables_dir, on_invalid, rejects_out)), n)
    sinks.write_lines(best.coalesce(1), out, key_value_line("page", "n"))
    return read_key_counts(spark, out).withColumnRenamed("key", "page")


def page_count_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                   on_invalid: str = "fail", rejects_out: str | None = None) -> DataFrame:
    """First ranking step: ``page<TAB>n`` counts in 3 shards, each sorted by page."""
    out = _out(spark, out, "page-counts")
    counts = pages.page_views(_request_pages(spark, tables_dir, on_invalid, rejects_out))
    sinks.write_sharded(counts, out, "page", 3, line=key_value_line("page", "n"))
    return read_key_counts(spark, out).withColumnRenamed("key", "page")


def page_rank_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                  counts_path: str | None = None, on_invalid: str = "fail") -> DataFrame:
    """Second ranking step: read stored page counts and write every distinct (page, n) as
    ``page=P, count=N`` lines in rank order to one file. Without ``counts_path`` the first step runs
    before, with ``on_invalid`` for its lines."""
    if counts_path is None:
        counts_path = fresh_path(spark, "page-counts")
        page_count_job(spark, tables_dir, counts_path, on_invalid)
    out = _out(spark, out, "page-rank")
    counts = read_key_counts(spark, counts_path).withColumnRenamed("key", "page")
    counts, _ = materialize(counts.distinct(), "ranked-pages")
    one_file = counts.repartition(1).sortWithinPartitions(F.col("n").desc(), F.col("page").asc())
    sinks.write_labelled_records(one_file, out, "pages")
    return pages.rank_pages(counts, collapse=False)


# orders --------------------------------------------------------------------------------------

def order_top_lines_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                        n: int = 3, shards: int = 2) -> DataFrame:
    """Each order's ``n`` largest lines as labelled records in ``shards`` order-keyed files."""
    out = _out(spark, out, "order-top-lines")
    best, _ = materialize(orders.top_lines_per_order(order_queries.purchase_lines(spark, tables_dir), n),
                          "top-lines")
    sinks.write_sharded(best, out, "order_id", shards, line=labelled_line("order_lines"))
    return best


def order_grouped_top_lines_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                                n: int = 3, shards: int = 2) -> DataFrame:
    """The order job through grouping: the first ``n`` lines of each order, clustered by order in
    ``shards`` files and sorted by order, then amount descending, as labelled records. Only those
    first lines reach the few tasks that write the shards."""
    check_positive(n)
    out = _out(spark, out, "order-grouped-top-lines")
    firsts, _ = materialize(orders.first_lines_per_order(order_queries.purchase_lines(spark, tables_dir), n),
                            "first-lines")
    clustered = (firsts.repartition(shards, "order_id")
                 .sortWithinPartitions(F.col("order_id"), *orders.line_ranking()))
    sinks.write_labelled_records(clustered, out, "order_lines")
    sinks.fill_missing_shards(spark, out, shards)
    return firsts


def order_user_join_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Orders joined to their user's current account, written as labelled joined records."""
    out = _out(spark, out, "order-user-join")
    joined, _ = materialize(order_queries.enrich_orders(spark, tables_dir), "joined-orders")
    sinks.write_labelled_records(joined, out, "joined_orders")
    return joined


def account_history_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the ``accounts`` change log into the stored history at ``table`` and return it: what each account said
    from when until when."""
    return accounts.merge_account_history(read_table(spark, tables_dir, "accounts"), _out(spark, table, "account-history"))


ACCOUNT_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY name DESC NULLS LAST, age DESC NULLS LAST,
                             friend DESC NULLS LAST) = 1)
SELECT user_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       name, age, friend
FROM versions"""


# friends -------------------------------------------------------------------------------------

def friend_pairs_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """For each listed friend, every pair of people who both list it, as ``a-b<TAB>friend``."""
    out = _out(spark, out, "friend-pairs")
    pairs, _ = materialize(friend_queries.shared_friend_pairs(spark, tables_dir), "shared-pairs")
    sinks.write_lines(pairs, out, friends.pair_text_line())
    return pairs


def common_friends_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Both common-friend steps: pairs sharing friends with all their shared friends, written
    as ``a-b<TAB>f1,f2,...`` lines."""
    out = _out(spark, out, "common-friends")
    shared, _ = materialize(friend_queries.common_friends(spark, tables_dir), "shared-friends")
    sinks.write_lines(shared, out, friends.friends_text_line())
    return shared


# DuckDB statement for the rows of the traffic job in quarantine mode: valid raw lines, summed
# per phone and placed in the home region.
TRAFFIC_BY_REGION_JOB_SQL = """
WITH cleaned AS (
  SELECT string_split(rtrim(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END,
                            chr(9)), chr(9)) AS f
  FROM flow_lines),
parsed AS (
  SELECT f[2] AS phone,
         CASE WHEN len(f) >= 9 AND regexp_full_match(f[-3], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[-3]) AS BIGINT) END AS up,
         CASE WHEN len(f) >= 9 AND regexp_full_match(f[-2], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[-2]) AS BIGINT) END AS down
  FROM cleaned),
totals AS (
  SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down
  FROM parsed WHERE up IS NOT NULL AND down IS NOT NULL GROUP BY phone)
SELECT CAST(coalesce(p.region_id, 9) AS INTEGER) AS region_id, t.phone, t.up, t.down, t.up + t.down AS total
FROM totals t LEFT JOIN region_prefixes p ON length(t.phone) >= 3 AND substr(t.phone, 1, 3) = p.prefix"""
