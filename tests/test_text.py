"""Tokenizing, counting and indexing on small rows built here, plus properties at sf0.01."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchwise.operators import index, words
from batchwise.plans import text

LINES = [
    ("a.txt", 1, "a  b "),
    ("a.txt", 2, " a"),
    ("a.txt", 3, ""),
    ("a.txt", 4, "  "),
    ("b.txt", 1, "a\tb e-mail"),
    ("b.txt", 2, "hot hot hot x\x01y c++"),
    ("a.txt", 5, "e-mail hot Hot hot"),
]


def java_split(line: str) -> list[str]:
    """What Java's String.split(" ") returns for a line."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(LINES, "doc string, line_no int, line string").repartition(3)


def test_tokenize_follows_java_split(spark, corpus):
    got = {(r.doc, r.line_no): [] for r in corpus.collect()}
    for row in words.tokenize(corpus).orderBy("doc", "line_no", "pos").collect():
        got[(row.doc, row.line_no)].append(row.word)
    for doc, line_no, line in LINES:
        assert got[(doc, line_no)] == java_split(line), line
    assert got[("a.txt", 1)] == ["a", "", "b"]
    assert got[("a.txt", 2)] == ["", "a"]
    assert got[("a.txt", 3)] == [""]
    assert got[("a.txt", 4)] == []
    assert got[("b.txt", 1)] == ["a\tb", "e-mail"]


def test_word_count_matches_brute_force(corpus):
    want = Counter(w for _, _, line in LINES for w in java_split(line))
    got = {r.word: r.n for r in words.word_count(corpus).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("buckets", [1, 2, 3, 7])
def test_salted_counts_merge_back_to_word_count(corpus, buckets):
    salted = words.salted_partial_counts(corpus, buckets)
    assert salted.agg(F.max("salt")).first()[0] < buckets
    merged = {r.word: r.n for r in words.merge_salted_counts(salted).collect()}
    assert merged == {r.word: r.n for r in words.word_count(corpus).collect()}


def test_salting_spreads_a_hot_word(spark):
    rows = [("d", i, " ".join(["hot"] * 9 + ["cold"])) for i in range(50)]
    df = spark.createDataFrame(rows, "doc string, line_no int, line string")
    salted = words.salted_partial_counts(df, 3).where("word = 'hot'").collect()
    assert sorted(r.salt for r in salted) == [0, 1, 2]
    assert sum(r.n for r in salted) == 450


def test_term_frequency_sums_to_word_count(corpus):
    tf = index.term_frequency(corpus)
    summed = {r.word: r.n for r in words.sum_counts(tf.select("word", "n")).collect()}
    assert summed == {r.word: r.n for r in words.word_count(corpus).collect()}


def test_inverted_index_sorts_postings_and_keeps_hyphens(corpus):
    built = {r.word: [(p.doc, p.n) for p in r.postings]
             for r in index.inverted_index(index.term_frequency(corpus)).collect()}
    assert built["e-mail"] == [("a.txt", 1), ("b.txt", 1)]
    assert built["hot"] == [("a.txt", 2), ("b.txt", 3)]
    assert built["c++"] == [("b.txt", 1)]


def test_postings_line_layout(spark, corpus):
    built = index.inverted_index(index.term_frequency(corpus)).where("word = 'hot'")
    assert built.select(index.postings_line("->")).first()[0] == "hot\ta.txt->2\tb.txt->3\t"
    assert built.select(index.postings_line("-->")).first()[0] == "hot\ta.txt-->2\tb.txt-->3\t"


def test_load_postings_splits_at_last_separator(spark):
    stored = spark.createDataFrame([("e-mail-a.txt", 2), ("x/y/doc 1.txt", 1)], "key string, n long")
    dash = {(r.word, r.doc) for r in index.load_postings(stored, separator="-").collect()}
    assert ("e-mail", "a.txt") in dash
    slash = {(r.word, r.doc) for r in index.load_postings(stored, separator="/").collect()}
    assert ("x/y", "doc 1.txt") in slash


def test_search_documents_needs_every_token(corpus):
    got = {r.doc: r.hits for r in index.search_documents(corpus, ["hot", "e-mail", "hot"]).collect()}
    assert got == {"a.txt": 3, "b.txt": 4}
    assert index.search_documents(corpus, ["hot", "absent"]).count() == 0
    with pytest.raises(ValueError):
        index.search_documents(corpus, [])


def test_document_frequency_bounds(spark, sf001):
    df = text.document_frequency(spark, sf001)
    docs = text.corpus(spark, sf001).select("doc").distinct().count()
    assert df.where((F.col("docs") > docs) | (F.col("docs") > F.col("n"))).count() == 0


def test_top_words_rejects_non_positive_k(corpus):
    with pytest.raises(ValueError):
        words.top_words(words.word_count(corpus), 0)


def test_approx_vocabulary_within_five_percent(spark, sf001):
    approx = {r.doc: r.words for r in text.approx_distinct_words_per_doc(spark, sf001).collect()}
    exact = {r.doc: r.w for r in text.tokenize(spark, sf001).groupBy("doc")
             .agg(F.countDistinct("word").alias("w")).collect()}
    assert approx.keys() == exact.keys()
    for doc, value in exact.items():
        assert abs(approx[doc] - value) <= 0.05 * value, doc


def test_word_weights(spark):
    rows = [("a", 1, "tea tea cup"), ("a", 2, "tea"), ("b", 1, "cup"), ("c", 1, "  "), ("d", 1, "cup jam")]
    found = {(r.word, r.doc): (r.n, r.weight) for r in index.word_weights(
        spark.createDataFrame(rows, "doc string, line_no int, line string")).collect()}
    # four documents, one of them without a word: tea and jam are in one of them, cup in three
    want = {("tea", "a"): (3, 3 * math.log(4)), ("cup", "a"): (1, math.log(4 / 3)), ("cup", "b"): (1, math.log(4 / 3)),
            ("cup", "d"): (1, math.log(4 / 3)), ("jam", "d"): (1, math.log(4))}
    assert found == {k: (n, pytest.approx(weight)) for k, (n, weight) in want.items()}


def test_lines_are_spread_over_tasks_of_bounded_size(spark):
    rows = [(f"d{i % 3}", "a b" if i % 2 else None) for i in range(1000)]
    lines = spark.createDataFrame(rows, "doc string, line string").coalesce(1)
    dealt = index.spread(lines, 50)
    assert dealt.rdd.getNumPartitions() == 28
    assert Counter(map(tuple, dealt.collect())) == Counter(rows)
