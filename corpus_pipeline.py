"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the ``documents`` schema and drop any extra columns. Empty input produces empty
output, and no stage requires ``doc_id`` to be unique or non-null.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, language_id, line_dedup, packing, simhash, suffix_dedup
from tallyhouse.llm.frames import WORD_PATTERN, settle
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Dataset

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low-confidence language prediction.

    Language profiles are trained on rows with a non-null ``lang``; if there are none, the result
    is empty. A null ``lang`` is filled with the prediction. Duplicate rows are either all kept or
    all dropped.
    """
    docs = DOCUMENTS.conform(docs)
    profiles = language_id.train_language_profiles(docs, language_id.load_pieces())
    identified_df = language_id.identify_languages(docs, profiles).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return DOCUMENTS.conform(
        identified_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents with no words."""
    return _drop_empty_documents(
        line_dedup.drop_repeated_lines(DOCUMENTS.conform(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical documents, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(
        DOCUMENTS.conform(docs), shingle_words=3, max_distance=2
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes, then drop documents with no words."""
    return _drop_empty_documents(
        suffix_dedup.remove_repeats(DOCUMENTS.conform(docs), min_bytes=200)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and its position in a 4,096-token sequence.

    See ``packing.assemble_sequences``.
    """
    pieces_df = packing.tokenize_and_split(docs, bpe.Vocabulary())
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _drop_empty_documents(docs: DataFrame) -> DataFrame:
    non_empty_df = docs.filter(F.col("text").rlike(WORD_PATTERN))
    return DOCUMENTS.conform(non_empty_df.withColumn("n_chars", F.length("text")))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )
