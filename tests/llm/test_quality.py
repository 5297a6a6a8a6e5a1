import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries
from tallyhouse.llm.decision_list import Condition, Rule, first_match, learn_rules
from tallyhouse.llm.frames import settle
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, read_texts

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    symbols, base_failed = re.findall("[#*$%&|<>]", text), len(
        words
    ) < 20 or n_repeat_words > 0.3 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_statistics_handle_edge_cases_long_text_and_duplicates(spark):
    def join_numbers(start, count):
        return " ".join(map(str, range(start, start + count)))

    boundary_cases = [
        join_numbers(0, 19),
        join_numbers(0, 20),
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\nx",
    ]
    boundary_cases += [
        f"{join_numbers(0, 15)} {join_numbers(100, n_filler)}\n{join_numbers(0, 15)}"
        for n_filler in (69, 70)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_cases,
                f"{generate_text(0, 90_000)} {generate_text(0, 50)}",
            ]
        ),
        (None, "one"),
    ]
    stats_df = quality.with_statistics(create_test_df(spark, rows * 2)).select(
        "doc_id", "row", *BASE_COLUMNS
    )
    expected = [(doc_id, "extra", *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(stats_df, expected * 2)


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(0)
    points = [(rng.uniform(-1, 1), rng.random(), rng.random()) for _ in range(4000)]
    true_labels = [(x < -0.2 and y > 0.5) or z < 0.1 for x, y, z in points]
    rows = [
        (*p, label, label != (rng.random() < 0.02))
        for p, label in zip(points, true_labels, strict=True)
    ]
    rows += [(None, math.nan, math.inf, False, False), (0.0, 0.0, 1.0, False, None)] * 5
    examples_df = create_test_df(
        spark, rows, "x double, y double, z double, truth boolean, bad boolean"
    )
    rules = learn_rules(examples_df, ["x", "y", "z"], F.col("bad"))
    rule_signatures = [
        {(condition.feature, condition.above) for condition in rule.conditions}
        for rule in rules
    ]
    assert {("x", False), ("y", True)} in rule_signatures and {
        ("z", False)
    } in rule_signatures
    assert (
        examples_df.where(F.isnotnull(first_match(rules)) != F.col("truth")).count()
        < 40
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [Rule((Condition("x", True, 5),)), Rule((Condition("x", True, 1),))]
    df = create_test_df(spark, zip([None, math.nan, 1.0, 5.0, 6.0]), "x double")
    assert_same_rows(
        df.select(first_match(rules)), zip([None, None, None, "x > 1", "x > 5"])
    )


def test_handles_null_duplicate_and_conflicting_labels(spark):
    # Deliberately corrupt every third document with symbols.
    rows = [
        (n, generate_text(n).replace(" ", "### " if n % 3 == 0 else " "))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] * 2 + [
        (1, 0),
        (2, None),
        (None, 0),
        (-1, 0),
    ]
    stats_df = quality.with_statistics(create_test_df(spark, [*rows, (None, None)]))
    rules = quality.learn_quality_rules(
        stats_df, create_test_df(spark, labels, LABEL_SCHEMA)
    )
    result_df = quality.apply_quality_rules(stats_df, rules).select("doc_id", "kept")
    assert_same_rows(result_df, [(None, False), *((n, n % 3 > 0) for n in range(90))])


def test_applies_only_base_checks_without_labels(spark):
    empty_df = quality.with_statistics(create_test_df(spark, []))
    assert (
        quality.learn_quality_rules(empty_df, create_test_df(spark, [], LABEL_SCHEMA))
        == []
    )
    assert quality.apply_quality_rules(empty_df, []).collect() == []
    result_df = quality.apply_quality_rules(
        quality.with_statistics(
            create_test_df(spark, [(1, generate_text(0)), (2, "short")])
        ),
        [],
    )
    assert_same_rows(
        result_df.select("kept", "rejected_by"), [(True, None), (False, "base")]
    )


def test_held_out_accuracy_on_corpus(spark, corpus_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    stats_df = settle(quality.with_statistics(docs_df))
    rules = quality.learn_quality_rules(stats_df, labels_df.where("doc_id % 3 > 0"))
    held_out_df = quality.apply_quality_rules(stats_df, rules).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    is_correct = [
        row.kept == row.quality
        for row in held_out_df.where("NOT base_failed").collect()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_corpus_statistics_match_reference_without_python_udfs(
    spark, corpus_dir, executed_plans
):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_same_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    assert result_df.where("base_failed AND kept").isEmpty()
    assert not executed_plans.having("Python|Pandas|Arrow", result_df)
