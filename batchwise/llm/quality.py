"""Quality rules learned from labelled documents, applied as plain Spark conditions.

Every text is described by a few counts (words, symbols, repeated lines, repeated word windows ...).
From labelled documents, sequential covering learns an ordered list of rules such as
"symbol_share > 0.08 and word_length > 5.1": each rule is grown condition by condition on one part
of the labelled documents, pruned on the rest, and kept while it stays precise. The list becomes
one CASE expression, so judging a corpus is a single scan without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.llm.sampling import bounded_sample
from batchwise.sources.filesystem import materialize

SPACE = r"[\x20\x09-\x0D]"
FEATURES = ("n_words", "word_length", "symbol_share", "mark_share", "capital_share", "digit_share",
            "repeat_share", "dup_line_share")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` when ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = stats.getField(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


def with_text_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` plus one struct column ``into`` describing the whole text.

    Words are runs of characters other than ASCII white space. The struct holds the counts
    n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words covered by three-word
    windows that occur twice or more), and the shares in ``FEATURES`` that the rules test. A null
    text counts as empty; every count and share is then 0.
    """
    taken = {c.lower() for c in docs.columns}
    words, lines, wins, spots = (_free(taken, n) for n in ("words", "lines", "windows", "spots"))
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn(words, F.array_remove(F.split(body, SPACE + "+"), ""))
    out = out.withColumn(lines, F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0))
    # each window's hash beside its position; sorting brings equal windows together
    out = out.withColumn(wins, F.sort_array(F.transform(F.col(words), lambda w, i: F.struct(
        F.xxhash64(w, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2)).alias("h"), i.alias("i")))))
    out = out.withColumn(spots, F.sort_array(F.filter(F.transform(F.col(wins), lambda x, k: F.when(
        (x["h"] == F.get(F.col(wins), k - 1)["h"]) | (x["h"] == F.get(F.col(wins), k + 1)["h"]), x["i"])),
        lambda i: i.isNotNull())))
    # a window covers three words, fewer when the next repeated window starts sooner
    covered = F.aggregate(F.transform(F.col(spots), lambda i, k: F.least(
        F.lit(3), F.coalesce(F.get(F.col(spots), k + 1) - i, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    counts = {
        "n_words": F.size(words), "word_chars": F.length(body) - F.regexp_count(body, F.lit(SPACE)),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")), "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(F.col(lines))), "n_repeat_words": covered,
        "n_marks": F.regexp_count(body, F.lit(r"[!?;:=_~^@+/\\(){}\[\]-]")),
        "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")), "n_digits": F.regexp_count(body, F.lit("[0-9]")),
    }
    raw = _free(taken, "counts")
    out = out.withColumn(raw, F.struct(*(c.cast("long").alias(n) for n, c in counts.items())))
    got = F.col(raw)

    def share(part: str, whole: str) -> Column:
        return F.when(got[whole] > 0, got[part] / got[whole]).otherwise(F.lit(0.0))

    shares = {"word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
              "mark_share": share("n_marks", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
              "digit_share": share("n_digits", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
              "dup_line_share": share("n_dup_lines", "n_lines")}
    all_stats = F.struct(*(got[n].alias(n) for n in counts), *(c.alias(n) for n, c in shares.items()))
    # filters on the statistics stop at a generator; pushed further down they would repeat all the work above
    return out.select(*docs.columns, F.explode(F.array(all_stats)).alias(into))


def _free(taken: set[str], name: str) -> str:
    """A column name that the table doesn't use yet."""
    while name in taken:
        name += "_"
    taken.add(name)
    return name


def base_failed(stats: Column) -> Column:
    """True for texts under 50 words, and for those of whose words more than half lie in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def learn_rules(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, bins: int = 24,
                max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.9,
                min_covered: int = 5) -> list[list[Condition]]:
    """Rules that recognise documents labelled ``quality`` 0; none when there is nothing to learn.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. At most about ``sample_rows``
    labelled documents of each label are used, so the fit costs the same for any corpus. Their
    features are cut at ``bins`` quantiles and counted per cell in Spark; only those counts reach
    the driver. Documents that fail ``base_failed`` are left out, as the rules never see them. A
    document labelled both 0 and 1 counts as 1.
    """
    one = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = bounded_sample(one, "doc_id", "quality", sample_rows)
    # at most about two samples of (id, label) rows, so the broadcast has a fixed bound
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = with_text_statistics(rows).where(~base_failed(F.col("stats")))
    stats, _ = materialize(described.select("doc_id", "quality", "stats"), "quality-sample")
    marks = stats.agg(*(F.percentile_approx(f"stats.{f}", [k / bins for k in range(1, bins)], 10_000).alias(f)
                        for f in FEATURES)).first()
    cuts = {f: sorted(set(marks[f] or [])) for f in FEATURES}
    cell = [sum((F.when(F.col(f"stats.{f}") > F.lit(t), 1).otherwise(0) for t in cuts[f]), F.lit(0)).alias(f)
            for f in FEATURES]
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")
    cells = (stats.select("quality", held, *cell).groupBy("held", *FEATURES)
             .agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") != 0).alias("good"))
             .collect())
    grow = [([r[f] for f in FEATURES], r["bad"], r["good"]) for r in cells if not r["held"]]
    prune = [([r[f] for f in FEATURES], r["bad"], r["good"]) for r in cells if r["held"]]
    return _cover(grow, prune, cuts, max_rules, max_conditions, min_precision, min_covered)


def _cover(grow, prune, cuts, max_rules, max_conditions, min_precision, min_covered):
    """Sequential covering: learn a rule, take away what it covers, repeat."""
    rules = []
    while len(rules) < max_rules:
        rule = _grow_rule(grow, cuts, max_conditions)
        best = max((rule[:k] for k in range(1, len(rule) + 1)), default=None,
                   key=lambda r: (_precision(*_counts(prune, r)), _counts(prune, r)[0]))
        if not best:
            break
        bad, good = (a + b for a, b in zip(_counts(prune, best), _counts(grow, best)))
        if bad < min_covered or _precision(bad, good) < min_precision:
            break
        rules.append([Condition(FEATURES[f], above, float(cuts[FEATURES[f]][at])) for f, above, at in best])
        grow = [c for c in grow if not _covers(best, c[0])]
        prune = [c for c in prune if not _covers(best, c[0])]
    return rules


def _grow_rule(cells, cuts, max_conditions):
    """Add the condition with the highest information gain until only bad documents are covered."""
    rule = []
    while len(rule) < max_conditions:
        bad, good = sum(c[1] for c in cells), sum(c[2] for c in cells)
        if not bad or not good:
            break
        start, best = math.log2(bad / (bad + good)), (0.0, None)
        for f, name in enumerate(FEATURES):
            bins = [[0, 0] for _ in range(len(cuts[name]) + 1)]
            for at, b, g in cells:
                bins[at[f]][0] += b
                bins[at[f]][1] += g
            low_bad = low_good = 0
            for cut in range(len(cuts[name])):
                low_bad, low_good = low_bad + bins[cut][0], low_good + bins[cut][1]
                for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if b and (gain := b * (math.log2(b / (b + g)) - start)) > best[0]:
                        best = (gain, (f, above, cut))
        if best[1] is None:
            break
        rule.append(best[1])
        cells = [c for c in cells if _covers(rule[-1:], c[0])]
    return rule


def _covers(rule, at) -> bool:
    return all((at[f] > cut) == above for f, above, cut in rule)


def _counts(cells, rule) -> tuple[int, int]:
    covered = [c for c in cells if _covers(rule, c[0])]
    return sum(c[1] for c in covered), sum(c[2] for c in covered)


def _precision(bad: int, good: int) -> float:
    return (bad + 1) / (bad + good + 2)


def rejecting_rule(rules: list[list[Condition]], stats: Column) -> Column:
    """The number of the first rule that a document meets, null when it meets none."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column(stats)
        out = F.when(met, F.lit(number)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rule)
    for every row of ``docs``; ``kept`` is false when the base test fails or a rule is met.

    Null and empty texts have no words, so they fail the base test. Repeated rows are judged each.
    """
    judged = with_text_statistics(docs.select("doc_id", "text"))
    stats = F.col("stats")
    judged = judged.select("doc_id", "stats", base_failed(stats).alias("base_failed"),
                           rejecting_rule(rules, stats).alias("rule"))
    return judged.select(
        "doc_id", *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def keep_good(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The rows of ``docs`` that pass the base test and meet no rule, with their columns unchanged."""
    name = _free({c.lower() for c in docs.columns}, "stats")
    judged = with_text_statistics(docs, into=name)
    return judged.where(~base_failed(F.col(name)) & rejecting_rule(rules, F.col(name)).isNull()).drop(name)
