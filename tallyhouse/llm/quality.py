"""Quality filtering by interpretable rules learned from text statistics, using only built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.decision_list import Rule, first_match, learn_rules
from tallyhouse.llm.frames import WORD_PATTERN, let, with_struct_fields

FEATURES = (
    "symbols_per_word",
    "mean_word_length",
    "capital_share",
    "non_letter_share",
    "distinct_word_share",
    "repeat_word_share",
    "dup_line_share",
    "words_per_line",
    "n_words",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8


def with_statistics(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """Add counts over the full ``text``, the ratios in ``FEATURES``, and ``base_failed``.

    The counts are ``n_words`` (delimited by ASCII whitespace), ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in an 8-gram that occurs at least twice). ``base_failed`` flags
    texts that are too short or too repetitive, regardless of the learned rules.

    Null text has zero words, and ratios with a zero denominator are 0. Statistics are computed
    per row, and existing columns with the same names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_word_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    with_counts = with_struct_fields(
        docs, let(words, lambda ws: let(lines, lambda ls: compute_counts(ws, ls)))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return with_counts.withColumns(
        {
            "symbols_per_word": ratio("n_symbols", "n_words"),
            "mean_word_length": ratio("word_chars", "n_words"),
            "capital_share": ratio("n_capitals", "word_chars"),
            "non_letter_share": ratio("n_non_letters", "word_chars"),
            "distinct_word_share": ratio("n_distinct_words", "n_words"),
            "repeat_word_share": ratio("n_repeat_words", "n_words"),
            "dup_line_share": ratio("n_dup_lines", "n_word_lines"),
            "words_per_line": ratio("n_words", "n_word_lines"),
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
        }
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that predict a ``quality`` of 0 among texts that pass the base checks.

    Labels are joined on ``doc_id``. Null ids and null labels are ignored. A document with
    multiple labels counts as low quality if the majority are 0.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    features = statistics.filter(~F.col("base_failed")).select("doc_id", *FEATURES)
    return learn_rules(
        features.join(mean_labels, "doc_id"), FEATURES, F.col("quality") < 0.5
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejected_by`` (``base``, the first matching rule, or null) and ``kept``."""
    reason = F.when(F.col("base_failed"), "base").otherwise(first_match(rules))
    return statistics.withColumns({"kept": F.isnull(reason), "rejected_by": reason})


def _repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Most texts have none, so a hash check serves as a fast path. The rest are compared exactly.
    """
    ngram_count = F.size(words) - _WINDOW_WORDS + 1
    starts = F.sequence(F.lit(1), ngram_count)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        content = F.array_join(F.slice(words, start, _WINDOW_WORDS), " ")
        return F.struct(content.alias("content"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbours = (
                F.get(sorted_ngrams, i + offset)["content"] for offset in (-1, 1)
            )
            return ngram["content"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(let(duplicate_starts, count_covered_words))
    )
