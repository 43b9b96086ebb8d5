"""Document quality by rules that are evaluated once and judged many times.

``rule_ledger`` measures every document and stores one bit for each rule it
fails. A policy is a named set of rules; ``apply_policy`` judges the stored
bits, and ``ablation`` tells what each rule of a policy contributes, so trying
another policy never reads the texts again.

A missing text counts as an empty one, which has no words and fails the
length rule. Repeated rows are judged each on its own. An empty table gives an
empty ledger. Columns of the input other than the id and text play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.columns import WHITE_SPACE, whole_row, words_of
from deskflow.sources.tables import read_table

# The rules in the order of their bits, as conditions on the measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "4 * n_exclamations > n_words",
    "word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
}
# Rule sets by version. A version never changes once documents were judged by it.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations")


def rule_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _removed(text: Column, pattern: str) -> Column:
    """Characters of a text that match a pattern of single characters."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(windows: Column, ordered: Column) -> Column:
    """Words inside windows of three whose hash occurs twice or more.

    ``ordered`` holds (hash, position) in order, so equal windows are
    neighbours; the covered stretches are then added up from left to right.
    """
    found = F.transform(ordered, lambda x, i: F.when(
        (x.h == F.get(ordered, i - 1).h) | (x.h == F.get(ordered, i + 1).h), x.i))
    covered = F.aggregate(
        F.array_sort(F.array_compact(found)),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a.n + p + 3 - F.greatest(a.end, p)).alias("n"), (p + 3).alias("end")),
        lambda a: a.n)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measure(rows: DataFrame, text: Column, *keep: str) -> DataFrame:
    """The kept columns and the measurements of ``text``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    split = rows.select(*keep, text.alias("t"), words_of(text).alias("w"), lines.alias("l"))
    hashed = split.select(
        *keep, "t", "w", "l",
        F.when(F.size("w") < 3, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
                        lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))).alias("g"))
    ordered = hashed.select("*", F.when(
        F.size(F.array_distinct("g")) < F.size("g"),
        F.sort_array(F.transform("g", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("o"))
    found = {
        "n_words": F.size("w"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": _removed(F.col("t"), "[#*$%&|<>]+"),
        "n_dup_lines": F.size("l") - F.size(F.array_distinct("l")),
        "n_repeat_words": _repeated_words(F.col("g"), F.col("o")),
        "n_lines": F.size("l"),
        "n_exclamations": _removed(F.col("t"), "!+"),
    }
    return ordered.select(*keep, *[found[name].cast("bigint").alias(name) for name in MEASUREMENTS])


def _failures() -> Column:
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return failed


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, one bit for each failed rule."""
    return measure(docs.select("doc_id", "text"), F.col("text"), "doc_id").withColumn("failures", _failures())


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(rule_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many documents fail it and how many fail
    nothing else, which are those that dropping the rule would let in."""
    failed = F.col("failures").bitwiseAND(F.lit(rule_mask(policy)))
    patterns = ledger.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]])
    each = patterns.select("failed", "n", F.inline(rules))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("fail_it"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("fail_only_it"))


def keep_good(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The documents that pass a policy, with all their columns.

    Spark moves a filter below the columns it reads and would then repeat
    every measurement for each mention of it. It leaves a filter where it is
    when that also reads a row number, so the filter names one.
    """
    measured = measure(docs.select(whole_row()), F.col("row.text"), "row")
    judged = measured.select("row", _failures().alias("failures"), F.monotonically_increasing_id().alias("n"))
    passes = F.col("failures").bitwiseAND(F.lit(rule_mask(policy))) == 0
    return judged.where(passes & (F.col("n") >= 0)).select("row.*")


def quality_of_documents(spark: SparkSession, tables_dir: str, policy: str = "v2") -> DataFrame:
    """Measurements and verdict of every document under a policy.

    ``base_failed`` tells whether the base policy alone rejects it.
    """
    judged = apply_policy(rule_ledger(read_table(spark, tables_dir, "documents")), policy)
    base_failed = F.col("failures").bitwiseAND(F.lit(rule_mask("base"))) != 0
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"), "failures")
