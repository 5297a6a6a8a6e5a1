"""Data quality checks for key integrity, completeness, duplicates and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import duplicates, facts, quality
from tallyhouse.queries.support import cast_decimals_to_double
from tallyhouse.sources.dataset import Dataset


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or incomplete product names, customer natural keys and incoming rep ids."""
    dataset = Dataset(spark, data_dir)
    return quality.find_key_problems(dataset.warehouse, dataset.rep_records)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, customer and rep ids in sales that have no matching dimension row."""
    return quality.find_foreign_key_violations(Dataset(spark, data_dir).warehouse)


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quarterly sales with both fact tables, reporting losses to invalid foreign keys."""
    warehouse = Dataset(spark, data_dir).warehouse
    return cast_decimals_to_double(
        quality.reconcile_sales_with_facts(
            warehouse, facts.rep_facts(warehouse), facts.product_facts(warehouse)
        )
    )


def idle_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, customers and reps that the latest year's reports omit for lack of sales."""
    return quality.find_inactive_dimension_rows(Dataset(spark, data_dir).warehouse)


def profile_txn_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's missing, empty, unparseable and duplicate values per field and month."""
    return quality.profile_feed(Dataset(spark, data_dir).txn_records)


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's sales amounts by year and currency."""
    return cast_decimals_to_double(
        quality.currency_mix(Dataset(spark, data_dir).txn_records)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above three times, or below a third of, the product's yearly median."""
    return cast_decimals_to_double(
        quality.find_price_outliers(Dataset(spark, data_dir).sales)
    )


def audit_sample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of fifty sales per territory and year."""
    return cast_decimals_to_double(
        quality.sample_sales_for_audit(Dataset(spark, data_dir).warehouse)
    )


def txn_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reused transaction ids, distinguishing resent duplicates from distinct sales."""
    return cast_decimals_to_double(
        duplicates.reused_txn_ids(Dataset(spark, data_dir).sales)
    )


def shared_rep_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reps who share a name, and therefore a fact row, with their individual sales."""
    return cast_decimals_to_double(
        duplicates.find_reps_sharing_name(Dataset(spark, data_dir).warehouse)
    )


def customer_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by transitive fuzzy name matching that tolerates case, spacing and typos."""
    return duplicates.customer_groups(Dataset(spark, data_dir).customers)


def similar_txn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of duplicate or near-duplicate feed files that would double-count sales."""
    return duplicates.resent_files(Dataset(spark, data_dir).txn_records)
