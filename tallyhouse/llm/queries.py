"""Entry points that take ``(spark, data_dir)`` and run corpus operators with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    chat,
    language_id,
    language_model,
    line_dedup,
    packing,
    quality,
    simhash,
    suffix_dedup,
    top_k,
)
from tallyhouse.llm.frames import settle
from tallyhouse.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from tallyhouse.sources.dataset import Dataset

# Brute-force DuckDB reference query for ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT queries.vec_id AS query_id, others.vec_id,
           list_inner_product(queries.components, others.components)::BIGINT AS score
    FROM vectors AS queries JOIN vectors AS others ON others.vec_id <> queries.vec_id
    WHERE queries.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir), bpe.Vocabulary()
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 80% of the documents."""
    return language_model.score_documents(
        _read_documents(spark, data_dir), _fold_id(5) == 1
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding itself."""
    vectors = Dataset(spark, data_dir).read(EMBEDDINGS)
    return top_k.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, linking documents within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = line_dedup.drop_repeated_lines(_read_documents(spark, data_dir))
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return deduplicated.select("doc_id", "text", "n_lines", n_dropped, "dropped_lines")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _fold_id(4).eqNullSafe(2)
    )
    profiles = language_id.train_language_profiles(
        docs.filter("NOT held_out"), language_id.load_pieces()
    )
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules learned from the labels."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    statistics = settle(quality.with_statistics(docs).drop("text"))
    rules = quality.learn_quality_rules(
        statistics, Dataset(spark, data_dir).read(LABELS)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified = quality.apply_quality_rules(statistics, rules)
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    vocabulary = bpe.Vocabulary()
    return bpe.round_trip(docs, vocabulary, bpe.build_lexicon(docs, vocabulary)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return chat.rotate_perspectives(Dataset(spark, data_dir).read(CONVERSATIONS))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return suffix_dedup.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(DOCUMENTS)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
