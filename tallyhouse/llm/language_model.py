"""Score texts with a log-bilinear language model trained on the corpus itself.

The vocabulary grows with the corpus, so it stays in a Spark table. The neural model uses a
bounded set of word classes: each frequent word has its own class, and other words are grouped
by prefix. A token's probability is P(class | previous classes), from the neural model, times the
smoothed P(word | class), from the corpus counts. Both distributions are normalised over the
training words plus one unknown word per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    to_binary_array,
    block_slices,
    from_binary_array,
    split_words,
)
from tallyhouse.llm.frames import apply_in_blocks, settle
from tallyhouse.llm.log_bilinear import LogBilinear
from tallyhouse.operators.joins import lookup

# End-of-text token. It is always class 0, which also pads the context at the start of a text.
_END_TOKEN = ""
_SLOT, _CLASS = np.dtype("<i4"), np.dtype("<u2")
_CLASS_BLOCK_BYTES = 2 << 20

# Each block is dictionary-encoded: one row per text, with tokens stored as indices (slots) into the
# block's dictionary, and one row per distinct word. Only word rows are joined with the vocabulary.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "slots": pa.binary(),
        "slot": pa.int32(),
        "word": pa.string(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The training texts are split across ``rounds``. In each round, every task trains on its own
    partition and Spark averages the weights. Every training token is used; a corpus with fewer
    than ``min_tokens`` tokens is trained on for multiple epochs, up to ``max_epochs``.
    """

    frequent_words: int = 255
    beginnings: int = 255
    context: int = 2
    dimensions: int = 16
    rounds: int = 3
    rate: float = 0.2
    min_tokens: int = 1_000_000
    max_epochs: int = 20


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, then score every text in full.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended; a null
    or empty text has only the end token. For each row, returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10
    probability under add-half unigrams (``base_score``) and under the model (``score``), and
    the model's ``perplexity``.

    Ids are passed through and may be null. Duplicate rows are each counted and returned. Other
    columns are ignored. Without training rows, every token maps to the single unknown word and
    both scores are 0. ``score`` varies slightly with the partitioning of the input.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.monotonically_increasing_id().alias("number"),
    )
    blocks_df = settle(
        texts_df.mapInArrow(_index_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    )
    words_df = blocks_df.where(F.isnotnull("slot"))
    counts_df = (
        words_df.where(F.col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocab_df = settle(counts_df)
    classes = _WordClasses(vocab_df, config)

    entries_df = lookup(
        words_df.select("block", "slot", "word"), vocab_df, "word", "left"
    )
    entries_df = settle(
        classes.added_to(entries_df).select("block", "slot", "count", "class")
    )
    texts_df = blocks_df.where(F.isnull("slot")).select(
        "block", "doc_id", "held_out", "slots"
    )
    texts_df = settle(_with_counts(texts_df, entries_df, classes))

    model = LogBilinear.untrained(classes.shares, config.context, config.dimensions)
    epochs = min(config.max_epochs, -(-config.min_tokens // max(classes.tokens, 1)))
    assigned_round = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(config.rounds))
    for round_idx in range(config.rounds):
        train_df = texts_df.where(~F.col("held_out") & (assigned_round == round_idx))
        model = _train_round(
            model,
            train_df,
            config.rate / (round_idx + 1),
            max(epochs, 1),
            seed=round_idx,
        )

    texts_df = texts_df.withColumn("score", F.col("word_score") + _class_score(model))
    return texts_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(classes.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _WordClasses:
    """Word-to-class mapping with smoothed training token counts per class."""

    def __init__(self, vocab_df: DataFrame, config: TrainingConfig):
        def get_most_frequent(counts_df: DataFrame, name: str, limit: int) -> list[str]:
            return [
                row[name]
                for row in counts_df.orderBy(F.desc("count"), name).take(limit)
            ]

        def build_class_lookup(
            name: str, values: list[str], start_id: int
        ) -> DataFrame:
            class_ids = np.arange(start_id, start_id + len(values), dtype=np.int32)
            table = pa.table(
                {name: pa.array(values, pa.string()), f"{name}_class": class_ids}
            )
            return F.broadcast(vocab_df.sparkSession.createDataFrame(table))

        words_df = vocab_df.where(F.col("word") != _END_TOKEN)
        frequent_words = get_most_frequent(words_df, "word", config.frequent_words)
        frequent_words = [] if vocab_df.isEmpty() else [_END_TOKEN, *frequent_words]
        self._frequent = build_class_lookup("word", frequent_words, 0)
        prefix_counts = words_df.join(self._frequent, "word", "left_anti").groupBy(
            _word_prefix()
        )
        prefix_counts = prefix_counts.agg(F.sum("count").alias("count"))
        prefixes = get_most_frequent(prefix_counts, "beginning", config.beginnings)
        self._beginnings = build_class_lookup(
            "beginning", prefixes, len(frequent_words)
        )
        self._rest = len(frequent_words) + len(prefixes)

        token_counts, type_counts = np.zeros((2, self._rest + 1), np.int64)
        totals_df = (
            self.added_to(vocab_df).groupBy("class").agg(F.sum("count"), F.count("*"))
        )
        for class_id, token_count, type_count in totals_df.collect():
            token_counts[class_id], type_counts[class_id] = token_count, type_count
        has_unknown = np.arange(len(token_counts)) >= len(frequent_words)
        self.tokens = int(token_counts.sum())
        self.types = int(type_counts.sum())
        self.masses = token_counts + 0.5 * (type_counts + has_unknown)
        self.shares = self.masses / self.masses.sum()

    def added_to(self, words_df: DataFrame) -> DataFrame:
        joined_df = words_df.join(self._frequent, "word", "left").withColumn(
            "beginning", _word_prefix()
        )
        joined_df = joined_df.join(self._beginnings, "beginning", "left")
        class_id = F.coalesce("word_class", "beginning_class", F.lit(self._rest))
        return joined_df.select(*words_df.columns, class_id.alias("class"))


def _word_prefix() -> Column:
    return F.substring("word", 1, 2).alias("beginning")


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(
        block_id: pa.Scalar, size: int, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(size, field.type) for field in _BLOCK_SCHEMA}
        return pa.record_batch(
            nulls | columns | {"block": pa.repeat(block_id, size)}, _BLOCK_SCHEMA
        )

    for batch in batches:
        for texts in (batch[block] for block in block_slices(batch["text"])):
            words = split_words(pc.ascii_lower(texts["text"]))
            encoded = words.values.dictionary_encode()
            offsets = words.offsets.to_numpy()
            dictionary = pa.concat_arrays(
                [encoded.dictionary, pa.array([_END_TOKEN], words.values.type)]
            )
            slots = np.insert(
                encoded.indices.to_numpy(), offsets[1:], len(dictionary) - 1
            )
            lengths = np.diff(offsets) + 1
            held_out = np.repeat(
                texts["held_out"].to_numpy(zero_copy_only=False), lengths
            )
            block_id = texts["number"][0]
            yield build_batch(
                block_id,
                len(texts),
                doc_id=texts["doc_id"],
                held_out=texts["held_out"],
                slots=to_binary_array(slots.astype(_SLOT), lengths),
            )
            yield build_batch(
                block_id,
                len(dictionary),
                slot=np.arange(len(dictionary), dtype=np.int32),
                word=dictionary,
                count=np.bincount(slots[~held_out], minlength=len(dictionary)),
            )


def _with_counts(
    texts_df: DataFrame, entries_df: DataFrame, classes: _WordClasses
) -> DataFrame:
    """Cogroup texts and words by block to get token counts, count-based scores and class ids."""
    masses = classes.masses
    base_mass = classes.tokens + 0.5 * (classes.types + 1)

    def score_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
        slot_order = np.argsort(entries["slot"].to_numpy())
        counts = entries["count"].fill_null(0).to_numpy()[slot_order]
        class_ids = entries["class"].to_numpy()[slot_order].astype(_CLASS)
        slots, offsets = from_binary_array(texts["slots"].combine_chunks(), _SLOT)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[slots], offsets[:-1])

        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text(np.sign(counts)),
                "base_score": sum_per_text(np.log10((counts + 0.5) / base_mass)),
                "word_score": sum_per_text(
                    np.log10((counts + 0.5) / masses[class_ids])
                ),
                "classes": to_binary_array(class_ids[slots], np.diff(offsets)),
            }
        )

    return (
        texts_df.groupBy("block")
        .cogroup(entries_df.groupBy("block"))
        .applyInArrow(
            score_block,
            "doc_id long, held_out boolean, n_tokens long, n_known long,"
            " base_score double, word_score double, classes binary",
        )
    )


def _train_round(
    model: LogBilinear,
    texts_df: DataFrame,
    learning_rate: float,
    epochs: int,
    seed: int,
) -> LogBilinear:
    """Train a model copy per partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = replace(model, weights=model.weights.copy())
        n_tokens = 0
        squared_gradients = np.zeros_like(local_model.weights)
        for batch in batches:
            for block in block_slices(batch["classes"], _CLASS_BLOCK_BYTES):
                contexts, targets, _ = _build_examples(
                    batch["classes"][block], local_model.context
                )
                n_tokens += len(targets)
                rng = np.random.default_rng([seed, n_tokens])
                for _ in range(epochs):
                    local_model.train(
                        contexts, targets, learning_rate, squared_gradients, rng
                    )
        if n_tokens:
            indices = np.arange(len(local_model.weights))
            columns = {
                "cell": indices,
                "weight": local_model.weights,
                "tokens": np.full_like(indices, n_tokens),
            }
            yield pa.record_batch(columns)

    weights_df = texts_df.select("classes").mapInArrow(
        train_partition, "cell long, weight float, tokens long"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("tokens").cast("double")) / F.sum(
        "tokens"
    )
    averaged = (
        weights_df.groupBy("cell")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
    )
    weights = averaged.sort_by("cell")["weight"].to_numpy()
    return replace(model, weights=weights) if len(weights) else model


def _class_score(model: LogBilinear) -> Column:
    def score_block(classes: pa.Array) -> pa.Array:
        contexts, targets, offsets = _build_examples(classes, model.context)
        token_log_probs = model.log_probabilities(contexts, targets)
        return pa.array(np.add.reduceat(token_log_probs, offsets[:-1]) / np.log(10))

    return apply_in_blocks(score_block, F.col("classes"), "double", _CLASS_BLOCK_BYTES)


def _build_examples(
    classes: pa.Array, context_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's context classes (nearest first) and target class, plus text offsets."""
    targets, offsets = from_binary_array(classes, _CLASS)
    contexts = np.zeros((context_size, len(targets)), _CLASS)
    for lagged, source in zip(contexts, [targets, *contexts]):
        lagged[1:] = source[:-1]
        lagged[offsets[:-1]] = 0
    return contexts, targets, offsets
