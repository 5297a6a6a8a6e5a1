import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language_id, queries
from tallyhouse.llm.piece_lattice import PieceLattice
from tests.helpers import build
from tests.helpers.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, all_strings, create_test_df, generate_text

SCHEMA = "doc_id long, text string, lang string"
SMALL_LATTICE = PieceLattice([b"ab", b"ba", b"aab", b"abba", "bé".encode()])
WORDS = all_strings("abé", range(1, 6))


@pytest.fixture(scope="module")
def pieces():
    return language_id.load_pieces()


def enumerate_segmentations(word):
    if not word:
        return [[]]
    return [
        [SMALL_LATTICE.pieces.index(word[:end]), *rest]
        for end in range(1, len(word) + 1)
        if word[:end] in SMALL_LATTICE.pieces
        for rest in enumerate_segmentations(word[end:])
    ]


def test_forward_and_backward_passes_cover_all_segmentations():
    models = np.random.default_rng(0).dirichlet(
        np.ones(len(SMALL_LATTICE.pieces)), size=2
    )
    word_counts = np.arange(len(WORDS)) + 1
    likelihoods = []
    expected_counts = np.zeros(len(SMALL_LATTICE.pieces))
    for word, count in zip(WORDS, word_counts, strict=True):
        paths = enumerate_segmentations(word.encode())
        likelihoods.append(sum(models[:, path].prod(axis=1) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * models[0, path].prod() / likelihoods[-1][0],
            )
    assert SMALL_LATTICE.log_likelihoods(pa.array(WORDS), models) == pytest.approx(
        np.log(likelihoods).T
    )
    assert SMALL_LATTICE.expected_uses(
        pa.array(WORDS), word_counts, models[0]
    ) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    uniform_probs = np.full((1, len(SMALL_LATTICE.pieces)), 0.001)
    log_likelihood = SMALL_LATTICE.log_likelihoods(
        pa.array(["z" * 3000]), uniform_probs
    )
    assert log_likelihood == pytest.approx(3000 * math.log(0.001))


def reference_forward(lattice, word, models):
    log_probs = dict(zip(lattice.pieces, np.log(models).T))
    log_alpha = [np.zeros(len(models))]
    max_piece_len = max(map(len, log_probs))
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - max_piece_len), end)
            if word[start:end] in log_probs
        )
        log_alpha.append(
            np.logaddexp.reduce(
                [log_alpha[pos] + log_probs[word[pos:end]] for pos in starts]
            )
        )
    return log_alpha[-1]


@pytest.mark.parametrize("length", [1024, 1025, 16_384, 16_385, 33_000])
def test_log_likelihoods_match_reference_for_text_without_spaces(pieces, length):
    rng = random.Random(length)
    words = [
        "short",
        "-" * length,
        generate_text(length, length).replace(" ", "")[:length],
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(length // 3 + 1)),
    ]
    # Most pieces get near-zero probability, as they would for a language in a different script.
    models = (
        np.random.default_rng(0).dirichlet(np.full(len(pieces.pieces), 0.05), size=2)
        + 1e-8
    )
    expected = np.array(
        [reference_forward(pieces, word.encode(), models) for word in words]
    ).T
    assert pieces.log_likelihoods(pa.array(words), models) == pytest.approx(
        expected, rel=1e-10
    )


def test_handles_edge_cases_long_text_and_duplicates(spark, pieces):
    labelled_rows = [
        (n, generate_text(n, 50, lang), lang) for n in range(8) for lang in SYLLABLES
    ]
    labelled_rows += [
        (None, None, "fr"),
        (1, "123", "fr"),
        (2, "text", None),
        (3, "text", "und"),
    ]
    profiles = language_id.train_language_profiles(
        create_test_df(spark, labelled_rows * 2, SCHEMA), pieces, texts_per_language=5
    )
    assert profiles.languages == sorted(SYLLABLES)
    assert profiles.probabilities.sum(axis=1) == pytest.approx(1)

    expected = [
        (generate_text("new", 20, lang).title(), lang, 1.0) for lang in SYLLABLES
    ] * 2
    expected += [
        (f"{generate_text(0, 3000, 'en')} {generate_text(0, 100_000, 'es')}", "es", 1.0)
    ]
    expected += [(text, "und", 0.0) for text in (None, "", " ", "1 + ½ \N{HERB}")]
    docs_df = create_test_df(
        spark, [(None, text, "misleading") for text, *_ in expected], SCHEMA
    )
    predictions_df = language_id.identify_languages(docs_df, profiles)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    assert_same_rows(predictions_df.select("text", "lang_pred", "score"), expected)


def test_tie_resolves_to_first_language():
    uniform_probs = np.full((2, len(SMALL_LATTICE.pieces)), 0.001)
    predictions = language_id.LanguageProfiles(
        SMALL_LATTICE, ["de", "en"], uniform_probs
    ).predict(pa.array(["ab"]))
    assert predictions.to_pylist() == [{"lang_pred": "de", "score": 0.5}]


def test_predicts_undetermined_with_empty_training_set(spark, pieces):
    profiles = language_id.train_language_profiles(
        create_test_df(spark, [], SCHEMA), pieces
    )
    assert (
        language_id.identify_languages(create_test_df(spark, []), profiles).collect()
        == []
    )
    predictions_df = language_id.identify_languages(
        create_test_df(spark, [(1, "words")]), profiles
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_raises_when_max_languages_is_exceeded(spark, pieces):
    labelled_df = create_test_df(
        spark, [(1, "text", lang) for lang in SYLLABLES], SCHEMA
    )
    with pytest.raises(ValueError, match="more than 3 languages"):
        language_id.train_language_profiles(labelled_df, pieces, max_languages=3)


def test_held_out_accuracy_on_corpus(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in build.read_table(corpus_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in true_labels],
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions)
