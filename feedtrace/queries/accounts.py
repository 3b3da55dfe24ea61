"""Jobs and reports on the account feed and the delivered extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtrace.functions.stages import OUTPUT
from feedtrace.operators import extract, reshape
from feedtrace.operators.extract import ACCOUNT_LAYOUT
from feedtrace.operators.reconcile import diff_tables
from feedtrace.operators.spec_model import DIRECT_MAPPING
from feedtrace.plans import accounts, transfers
from feedtrace.schemas import TABLES
from feedtrace.sources.tables import read_table
from feedtrace.workspace import materialize, new_folder

AMOUNT_RECORD_TYPE = 9019
# Columns that the delivered extract is expected to copy from the source unchanged.
COPIED_COLUMNS = ["holder", "product", "status", "value"]

# Account feed mapping: columns shared by all record types, then each type's own columns and composite key columns.
SHARED_COLUMNS = ["record_id", "file_date", "acct_no", "branch"]
RECORD_MAPPINGS = {
    9000: (["holder", "status", "value"], "acct_no, branch"),
    9004: (["city", "postcode"], "acct_no, branch"),
    9005: (["code", "setting"], "acct_no, branch, code"),
    9019: (["code", "value"], "acct_no, branch, code, file_date"),
}


def _build_account_spec(spark: SparkSession, namespace: str) -> DataFrame:
    """Build a long-format output spec from the account feed mapping."""
    rows = []
    for rec_type, (columns, key_columns) in RECORD_MAPPINGS.items():
        rows += [
            (name, rec_type, DIRECT_MAPPING, None)
            for name in [*SHARED_COLUMNS, *columns]
        ]
        rows.append(("record_key", rec_type, "Composite Key", key_columns))
    spec_rows = [
        (namespace, OUTPUT, ordinal, name, None, *rest, None)
        for ordinal, (name, *rest) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(spec_rows, TABLES["spec_rows"])


def apply_spec_to_table(
    spark: SparkSession,
    tables_dir: str,
    spec: DataFrame | None = None,
    namespace: str = "accounts",
) -> DataFrame:
    """Apply a long-format spec's direct mappings and composite keys to build intermediates from the account records."""
    records_df = read_table(spark, tables_dir, "account_records")
    spec = spec or _build_account_spec(spark, namespace)
    return transfers.apply_spec(
        records_df,
        spec,
        namespace,
        new_folder(spark, "mapped-table"),
        "account_records",
    )


def account_extract_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the output extract with one row per account, using its latest records of each type."""
    records_df = read_table(spark, tables_dir, "account_records")
    return accounts.build_extract(records_df, new_folder(spark, "account-extract"))


def route_by_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed into one staging folder per record type and return a routing summary."""
    return accounts.route_feed(
        read_table(spark, tables_dir, "account_records"),
        new_folder(spark, "routed-feed"),
    )


def dated_account_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all complete daily deliveries and return the current accounts table."""
    records_df = read_table(spark, tables_dir, "account_records")
    return accounts.upsert_accounts(records_df, new_folder(spark, "current-accounts"))


def transpose_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot the amount records to one row per account and delivery date, with a column per code."""
    keys = [*ACCOUNT_LAYOUT.keys, "file_date"]
    amounts_df = (
        read_table(spark, tables_dir, "account_records")
        .filter(
            (col("rec_type") == AMOUNT_RECORD_TYPE) & extract.has_complete_key(keys)
        )
        .select("record_id", *keys, "code", "value")
        .distinct()
    )
    codes_by_column = {
        column.name: column.code
        for column in ACCOUNT_LAYOUT.record_types[AMOUNT_RECORD_TYPE]
    }
    return reshape.transpose(amounts_df, keys, "code", "value", codes_by_column)


def untranspose_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the delivered extract to one row per account attribute."""
    attributes = ["status", "product", "holder", "value", "segment", "risk_grade"]
    delivered_df = read_table(spark, tables_dir, "delivered_extract")
    unpivoted_df = reshape.untranspose(
        delivered_df, ["row_id", *ACCOUNT_LAYOUT.keys], attributes
    )
    return unpivoted_df.select("row_id", "column_name", *ACCOUNT_LAYOUT.keys, "cell")


def _read_latest_source_and_delivery(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest base record and the latest delivered row for each account."""
    base_records_df = read_table(spark, tables_dir, "account_records").filter(
        col("rec_type") == ACCOUNT_LAYOUT.base_type
    )
    delivered_df = read_table(spark, tables_dir, "delivered_extract")
    return (
        extract.get_latest_rows(
            base_records_df,
            ACCOUNT_LAYOUT.keys,
            COPIED_COLUMNS,
            extract.recency_sort_key(),
        ),
        extract.get_latest_rows(
            delivered_df, ACCOUNT_LAYOUT.keys, COPIED_COLUMNS, col("row_id")
        ),
    )


def identity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the delivered extract's identity-mapped columns match the account records."""
    return extract.identity_check(
        *_read_latest_source_and_delivery(spark, tables_dir),
        ACCOUNT_LAYOUT.keys,
        COPIED_COLUMNS,
    )


def extract_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a cell-level diff of the account records and the delivered extract, with source and target values."""
    return diff_tables(
        *map(materialize, _read_latest_source_and_delivery(spark, tables_dir)),
        ACCOUNT_LAYOUT.keys,
        COPIED_COLUMNS,
    )


def common_column_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the account records by value and write the columns shared with the delivered extract as CSV."""
    table_names = ("account_records", "delivered_extract")
    source_df, target_df = (read_table(spark, tables_dir, name) for name in table_names)
    return transfers.transfer_common_columns(
        source_df, target_df, new_folder(spark, "column-transfer"), table_names
    )
