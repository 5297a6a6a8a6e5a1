"""Language identification using unigram models marginalised over segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities,
learned by expectation maximisation. A text's likelihood in a language is summed over all
possible segmentations, so no single tokenisation favours one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import block_slices, split_words
from tallyhouse.llm.frames import (
    apply_in_blocks,
    settle,
    get_tokenizer_path,
    with_struct_fields,
)
from tallyhouse.llm.piece_lattice import PieceLattice
from tallyhouse.operators.batches import chunk_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.spreading import across_tasks

UNDETERMINED = "und"

# Fraction of each language's probability mass distributed uniformly to cover unseen pieces.
_SMOOTHING = 0.001

# Limit in bytes. Training skips longer words because the backward pass stores the full lattice.
_MAX_TRAINING_WORD_LENGTH = 10_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Unigram models with one row of piece ``probabilities`` per entry in ``languages``."""

    lattice: PieceLattice
    languages: list[str]
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_idx = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = self._log_likelihoods(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            has_letter = has_letter.to_numpy(zero_copy_only=False)
            best_idx = np.where(
                has_letter, log_likelihoods.argmax(axis=0), len(self.languages)
            )
            scores = has_letter / np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Sum word log-likelihoods per language and text, since pieces never span two words."""
        words = split_words(pc.utf8_lower(texts))
        encoded = words.values.dictionary_encode()
        word_scores = self.lattice.log_likelihoods(
            _prepend_space(encoded.dictionary), self.probabilities
        )
        text_idx = pc.list_parent_indices(words).to_numpy()
        word_idx = encoded.indices.to_numpy()
        return np.array(
            [np.bincount(text_idx, row[word_idx], len(texts)) for row in word_scores]
        )


def load_pieces(path: str | None = None) -> PieceLattice:
    """Load the lowercase pieces of a SentencePiece model, by default from ``TOKENIZER_DIR``."""
    path = path or get_tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )
    return PieceLattice(piece.encode() for piece in pieces if piece == piece.lower())


def train_language_profiles(
    labelled_df: DataFrame,
    lattice: PieceLattice,
    *,
    texts_per_language: int = 1000,
    iterations: int = 3,
    max_languages: int = 250,
) -> LanguageProfiles:
    """Train profiles on at most ``texts_per_language`` distinct full texts per ``lang``.

    Texts are sampled by hash, so duplicates count once and row order does not matter. Rows with
    a null or ``und`` language or with no letters are ignored; if no rows remain, no language is
    learned. The profiles are serialized to every task, so more than ``max_languages`` distinct
    labels raise ``ValueError``.
    """
    word_counts_df = settle(
        _count_words_by_language(_sample_texts(labelled_df, texts_per_language))
    )
    languages = sorted(
        row.lang
        for row in word_counts_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    probabilities = np.full(
        (len(languages), len(lattice.pieces)), 1 / len(lattice.pieces)
    )
    for _ in range(iterations if languages else 0):
        counts = _compute_expected_counts(
            word_counts_df, LanguageProfiles(lattice, languages, probabilities)
        )
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        probabilities = (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(
            lattice.pieces
        )
    return LanguageProfiles(lattice, languages, probabilities)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its ``score``.

    The score is the posterior probability under a uniform prior; ties are broken alphabetically.
    Texts that are null or have no letters get ``und`` and 0, as do all texts if no language was
    learned. Predictions depend only on the text, so duplicate rows get the same result. Existing
    ``lang_pred`` and ``score`` columns are replaced.
    """
    prediction = apply_in_blocks(
        profiles.predict, F.col("text"), "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction)


def _sample_texts(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample texts per language by ranking their hashes, so only sampled texts are shuffled."""
    valid_df = labelled_df.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    ranked_df = number_rows(
        valid_df.drop("text").distinct(), "place", ["draw"], within=["lang"]
    )
    sampled_hashes_df = ranked_df.filter(F.col("place") <= sample_size)
    cutoffs_df = settle(
        sampled_hashes_df.groupBy("lang").agg(F.max("draw").alias("highest"))
    )
    sampled_df = lookup(valid_df, cutoffs_df, "lang").filter(
        F.col("draw") <= F.col("highest")
    )
    return across_tasks(sampled_df.distinct(), "draw")


def _count_words_by_language(texts_df: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                words = split_words(pc.utf8_lower(batch["text"][block]))
                lang = batch["lang"][block].take(pc.list_parent_indices(words))
                pairs = pa.table({"lang": lang, "word": _prepend_space(words.values)})
                groups = pairs.group_by(["lang", "word"], use_threads=False)
                yield from groups.aggregate([([], "count_all")]).to_batches()

    counts_df = texts_df.mapInArrow(
        count_words, "lang string, word string, count_all long"
    )
    counts_df = counts_df.filter(F.octet_length("word") <= _MAX_TRAINING_WORD_LENGTH)
    return counts_df.groupBy("lang", "word").agg(F.sum("count_all").alias("count"))


def _compute_expected_counts(
    word_counts_df: DataFrame, profiles: LanguageProfiles
) -> np.ndarray:
    """Run the E-step in Spark, summing expected counts into a language-by-piece matrix."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(profiles.probabilities)
        for chunk in chunk_batches(batches, 200_000):
            for language_idx, language in enumerate(profiles.languages):
                language_words = chunk.filter(pc.equal(chunk["lang"], language))
                counts[language_idx] += profiles.lattice.expected_uses(
                    language_words["word"].combine_chunks(),
                    language_words["count"].to_numpy(),
                    profiles.probabilities[language_idx],
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": counts.ravel()[flat_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros_like(profiles.probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _prepend_space(words: pa.Array) -> pa.Array:
    """Prepend a space to each word to match word-initial pieces."""
    return pc.binary_replace_slice(words, 0, 0, " ")
