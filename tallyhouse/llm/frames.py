"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import BLOCK_BYTES, block_slices
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import temporary_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and immediately clean up upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, build_df())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def common_prefix_length(pair: Column) -> Column:
    """Return the common prefix length of a two-string array, using binary search."""

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        left, right = (F.substring(pair[i], prefix_length + 1, step) for i in (0, 1))
        return prefix_length + F.when(
            (left == right) & (F.length(left) == step), step
        ).otherwise(0)

    return F.aggregate(
        F.lit([1 << bit for bit in range(30, -1, -1)]), F.lit(0), extend_prefix
    )


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to ``values`` as an Arrow UDF, in blocks of bounded size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch, block_bytes):
                yield func(batch[block])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(values)


def document_key() -> Column:
    """Build a composite key that sorts by id and disambiguates duplicate or null ids by text."""
    is_null_id = F.isnull("doc_id")
    doc_id = F.col("doc_id")
    return F.struct(
        is_null_id.alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``new_columns``, replacing fields of the same name."""
    # Compute these first, because Spark can resolve names to lateral aliases in the same select.
    combined_df = rows.select(
        "row", *(column.alias(f"new_{name}") for name, column in new_columns.items())
    )
    field_names = rows.schema["row"].dataType.names
    field_names = [
        name.lower() if name.lower() in new_columns else name for name in field_names
    ]
    columns = {name: F.col("row")[name] for name in field_names}
    columns |= {name: F.col(f"new_{name}") for name in new_columns}
    return combined_df.select(*(column.alias(name) for name, column in columns.items()))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns of the same name."""
    packed_df = rows.select(pack_row(), struct.alias("new"))
    return unpack_row(
        packed_df,
        {name: F.col("new")[name] for name in packed_df.schema["new"].dataType.names},
    )
