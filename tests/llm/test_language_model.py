import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import TrainingConfig, score_documents
from tallyhouse.llm.log_bilinear import LogBilinear
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, read_texts


def reference_unigram_scores(rows, is_held_out):
    tokenised = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        t for doc_id, tokens in tokenised if not is_held_out(doc_id) for t in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenised:
        log_probs = (
            math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for t in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), n_in_vocab, total, math.fsum(
            log_probs
        )


@pytest.fixture
def model():
    untrained = LogBilinear.untrained(
        np.array([0.1, 0.2, 0.3, 0.4]), context=2, dimensions=3
    )
    return replace(
        untrained, weights=np.random.default_rng(1).normal(size=len(untrained.weights))
    )


def test_probabilities_sum_to_one_in_every_context(model):
    *contexts, targets = np.array(list(product(range(4), repeat=3))).T
    probabilities = np.exp(model.log_probabilities(np.array(contexts), targets))
    assert probabilities.reshape(-1, 4).sum(axis=1) == pytest.approx(1)


def test_nce_gradient_matches_finite_differences(model):
    contexts = [[0, 3], [1, 1]]
    targets = [2, 3]
    noise = [0, 2, 2]

    def objective(weights):
        inputs, outputs, biases, matrices = model._parts(weights)
        total = 0
        for prev_token, prev2_token, target in zip(*contexts, targets, strict=True):
            predicted = (
                inputs[prev_token] @ matrices[0] + inputs[prev2_token] @ matrices[1]
            )
            odds = np.exp(outputs @ predicted + biases) / len(noise)
            total += np.log(odds / (1 + odds))[target] - np.log(1 + odds)[noise].sum()
        return total

    steps = np.eye(len(model.weights)) * 1e-6
    numerical_gradient = [
        (objective(model.weights + h) - objective(model.weights - h)) / 2e-6
        for h in steps
    ]
    gradient = model.gradient(
        np.array(contexts)[:, None], np.array([targets]), np.array([noise])
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_handles_edge_cases_long_text_and_duplicates(spark, as_if_large):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000), "never seen"]),
        (3, "one"),
        (None, "one"),
    ]
    scores = score_documents(
        create_test_df(spark, rows), F.col("doc_id") % 5 == 0
    ).collect()
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 5 == 0
    )
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_word_order_is_learned_and_probabilities_are_normalised(spark):
    candidates = [
        " ".join(words) for n in range(8) for words in product("abcz", repeat=n)
    ]
    rows = [*enumerate(candidates), *((-n, "a b c") for n in range(1, 300))]
    config = TrainingConfig(frequent_words=1, beginnings=1, max_epochs=100)
    scores_df = score_documents(
        create_test_df(spark, rows), F.col("doc_id") >= 0, config
    )
    probabilities = {
        candidates[row.doc_id]: 10**row.score
        for row in scores_df.filter("held_out").collect()
    }
    assert probabilities["a b c"] > 0.9
    assert 0.99 < sum(probabilities.values()) <= 1


@pytest.mark.parametrize("rows", [[], [(1, "only held out")]])
def test_handles_empty_training_set(spark, rows):
    scores_df = score_documents(create_test_df(spark, rows), F.lit(True))
    assert_same_rows(scores_df, [(1, True, 4, 0, 0, 0.0, 0.0, 1.0)] * len(rows))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    scores = queries.language_model_scores(spark, corpus_dir).collect()
    rows = read_texts(corpus_dir).items()
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert_same_rows([row[:6] for row in scores], expected)
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
