"""File-level validation of input files. Each file is accepted or rejected as a whole."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.scratch import materialize
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.records import drop_placeholder_rows, parse_reps, parse_txns
from tallyhouse.tables import Table

# File verdicts in order of precedence: the first that applies is used.
ILL_FORMED = "ill_formed"
BAD_VALUE = "bad_value"
DUPLICATE_KEY = "duplicate_key"
OK = "ok"

VALIDATION_COLUMNS = {
    "source_file": "string",
    "verdict": "string",
    "record_count": "bigint",
    "bad_records": "bigint",
    "first_bad_record": "bigint",
}
REJECTED_FILES = Table("rejected_files", VALIDATION_COLUMNS)


class ValidationResult(NamedTuple):
    """Typed records from a set of files, parsed once, and each file's validation verdict."""

    records: DataFrame
    verdicts: DataFrame

    def accepted_files(self) -> DataFrame:
        return self.verdicts.filter(F.col("verdict") == OK)

    def rejected_files(self) -> DataFrame:
        return REJECTED_FILES.conform(self.verdicts.filter(F.col("verdict") != OK))

    def accepted_records(self) -> DataFrame:
        accepted = self.accepted_files().select("source_file")
        return lookup(
            drop_placeholder_rows(self.records), accepted, "source_file", "left_semi"
        )

    def without(self, excluded_files: DataFrame) -> ValidationResult:
        """Return a result with the given files excluded from the verdicts by ``source_file``."""
        remaining_verdicts = self.verdicts.join(
            excluded_files.select("source_file"), "source_file", "left_anti"
        )
        return ValidationResult(self.records, remaining_verdicts)


def validate_files(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return a verdict per file, checking that it is well-formed and all records are loadable."""
    well_formed = F.col("well_formed")
    bad_record_no = F.when(~F.col("loadable"), F.col("record_no"))
    verdict = F.when(~well_formed, ILL_FORMED).when(
        F.count(bad_record_no) > 0, BAD_VALUE
    )
    verdicts = records.groupBy("source_file", "well_formed").agg(
        verdict.otherwise(OK).alias("verdict"),
        F.when(well_formed, F.count("record_no")).alias("record_count"),
        F.when(well_formed, F.count(bad_record_no)).alias("bad_records"),
        F.min(bad_record_no).alias("first_bad_record"),
        *aggregates,
    )
    return verdicts.drop("well_formed")


def validate_txns(raw_txns: DataFrame, *aggregates: Column) -> ValidationResult:
    """Reject transaction files that are malformed or have an unparseable quantity or total."""
    records = materialize(parse_txns(raw_txns))
    return ValidationResult(records, materialize(validate_files(records, *aggregates)))


def validate_reps(
    raw_reps: DataFrame, existing_reps: DataFrame | None = None
) -> ValidationResult:
    """Reject rep files with malformed XML, an unparseable id or commission, or a key conflict.

    Duplicate ids within a file are allowed; the verdicts include a ``distinct_reps`` count.
    """
    records = materialize(parse_reps(raw_reps))
    verdicts = validate_files(
        records, F.count_distinct("rep_id").alias("distinct_reps")
    )
    return reject_key_conflicts(
        ValidationResult(records, materialize(verdicts)), existing_reps
    )


def reject_key_conflicts(
    reps: ValidationResult, existing_reps: DataFrame | None = None
) -> ValidationResult:
    """Reject files with a rep id already in ``existing_reps`` or in an earlier valid file.

    Files are ordered by name. An earlier file counts even if it has a key conflict of its own.
    """
    records, verdicts = reps
    valid_records = reps.accepted_records()
    first_file_per_rep = valid_records.groupBy("rep_id").agg(
        F.min("source_file").alias("source_file")
    )
    if existing_reps is not None:
        first_file_per_rep = first_file_per_rep.join(
            existing_reps, "rep_id", "left_anti"
        )
    new_key_counts = first_file_per_rep.groupBy("source_file").agg(
        F.count("*").alias("granted")
    )
    has_conflict = (F.col("verdict") == OK) & (
        coalesce_zero(F.col("granted")) < F.col("distinct_reps")
    )
    verdicts = verdicts.join(new_key_counts, "source_file", "left").withColumn(
        "verdict", F.when(has_conflict, DUPLICATE_KEY).otherwise(F.col("verdict"))
    )
    return ValidationResult(records, materialize(verdicts.drop("granted")))


def validate_inbox(inbox: Inbox) -> DataFrame:
    """Return the validation verdict for each inbox file without loading it."""
    inbox = inbox.pinned()
    rep_verdicts = validate_reps(inbox.reps()).verdicts.select(*VALIDATION_COLUMNS)
    return validate_files(parse_txns(inbox.txns())).unionByName(rep_verdicts)


def route_files(inbox: Inbox) -> DataFrame:
    """List the inbox files, numbered in load order, with flags for their target tables."""
    return number_rows(inbox.pinned().listing(), "file_no", ["source_file"]).select(
        "source_file",
        "file_no",
        "size_bytes",
        inbox.feeds_reps.alias("feeds_reps"),
        (~inbox.feeds_reps).alias("feeds_dimensions"),
        inbox.feeds_sales.alias("feeds_sales"),
    )
