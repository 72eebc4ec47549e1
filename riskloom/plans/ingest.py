"""Ingestion of raw application CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.session import checkpoint, resolve_output_folder
from riskloom.sources.csv_records import validate_records, infer_file_schemas
from riskloom.sources.inputs import read_table
from riskloom.sources.schemas import APPLICANT, SCHEMAS
from riskloom.sources.stored import append_new_rows, overwrite_table

RECORD_KEY = ("file_name", "record_no")
DELIVERY_SCHEMA = SCHEMAS["application_train"]


def application_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid records to the typed table, quarantine the rest, and return the typed table.

    Records are keyed by file name and record number, so reloading a file is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    validated_df = checkpoint(_read_validated_records(spark, data_dir))
    append_new_rows(
        _rejected_records(validated_df), f"{folder}/rejected_records", RECORD_KEY
    )
    accepted_df = validated_df.filter(col("reason").isNull()).select(
        *RECORD_KEY, *DELIVERY_SCHEMA.names
    )
    return append_new_rows(accepted_df, f"{folder}/loaded_applications", RECORD_KEY)


def application_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records that still fail validation, with the reason and the offending column."""
    rejected_df = _rejected_records(_read_validated_records(spark, data_dir))
    return overwrite_table(
        rejected_df,
        f"{resolve_output_folder(spark, output_dir)}/application_quarantine",
    )


def application_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its records to reveal schema drift between files."""
    return infer_file_schemas(read_table(spark, data_dir, "application_csv"))


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(
        read_table(spark, data_dir, "application_csv"), DELIVERY_SCHEMA, APPLICANT
    )


def _rejected_records(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select(*RECORD_KEY, "reason", "column_name", "record_text")
