"""Quality rules for text, evaluated by built-in Spark expressions only.

Measures of a text (lengths, symbols, stop words, repeated lines and passages)
are columns; a table of thresholds over them is compiled into one projection
that keeps or rejects each row.  Nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.columns import keeps_columns

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Very common short words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "that", "is", "for", "with",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est",
    "der", "die", "und", "das", "von", "mit", "den", "zu", "ist", "nicht",
    "el", "los", "las", "y", "del", "se", "con", "por", "una", "su",
)


@dataclass(frozen=True)
class Threshold:
    """A row passes while ``value``, an SQL expression over the measures, lies in [low, high]."""

    name: str
    value: str
    low: float | None = None
    high: float | None = None


#: Every row must pass all of these.  Ratios of texts without words are null and pass.
THRESHOLDS = (
    Threshold("word_length", "try_divide(word_chars, n_words)", 2, 16),
    Threshold("symbols", "try_divide(n_symbols, n_words)", high=0.5),
    Threshold("stop_words", "try_divide(n_stop_words, n_words)", low=0.02),
    Threshold("repeated_lines", "try_divide(n_dup_lines, n_lines)", high=0.5),
    Threshold("bullet_lines", "try_divide(n_bullet_lines, n_lines)", high=0.9),
    Threshold("ellipsis_lines", "try_divide(n_ellipsis_lines, n_lines)", high=0.3),
)


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than SPACES."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>"))


def repeated_positions(ordered: Column, width: int) -> Column:
    """How many words the windows that start at ``ordered`` (ascending positions) cover."""
    return F.aggregate(
        F.transform(ordered, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(ordered, i + 1) - x, F.lit(width)))),
        F.lit(0), lambda total, x: total + x)


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stop_words and the line counts.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts words inside a three-word window that occurs twice or
    more, the first time included.  Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    starts = F.transform(F.col("_windows"), lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    again = F.filter(F.col("_sorted"), lambda x, i: (x["h"] == F.get("_sorted", i + 1)["h"]) | (
        (i > 0) & (x["h"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"])))
    some = F.size("_windows") > F.size(F.array_distinct("_windows"))
    return (
        docs.withColumn("_text", text)
        .withColumn("_words", words(F.col("_text")))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0))
        .withColumn("_windows", F.when(F.size("_words") >= 3, F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_sorted", F.when(some, F.array_sort(starts)))
        .withColumn("_again", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.transform(again, lambda x: x["i"]))))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace("_text", GAP, "")).cast("long"))
        .withColumn("n_symbols", (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(repeated_positions(F.col("_again"), 3), F.lit(0)).cast("long"))
        .withColumn("n_stop_words", F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"))
        .withColumn("n_bullet_lines", F.size(F.filter("_lines", lambda x: x.rlike(r"^\s*[-*•]\s"))).cast("long"))
        .withColumn("n_ellipsis_lines", F.size(F.filter("_lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).cast("long"))
        .drop("_text", "_words", "_lines", "_windows", "_sorted", "_again")
    )


def failed_rules(thresholds: Sequence[Threshold]) -> Column:
    """The names of the thresholds that a row with measures fails, as one expression."""
    def fails(rule: Threshold) -> Column:
        value = F.expr(rule.value)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        return F.when(outside, F.lit(rule.name))

    return F.array_compact(F.array(*map(fails, thresholds)))


@keeps_columns
def judge(docs: DataFrame, text_col: str = "text", thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """Add the measures, base_failed, failed_rules and kept to ``docs``; columns of these names are replaced.

    base_failed: fewer than 50 words, or more than half of the words repeat in
    three-word windows.  kept: neither that nor any failed threshold.
    """
    return (
        with_measures(docs, text_col)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("failed_rules", failed_rules(thresholds))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
