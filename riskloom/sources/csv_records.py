"""Validation and schema inference for raw CSV data stored as one row per record.

Each row has a ``file_name``, a ``record_no`` and the ``record_text``. Record 0 is the file's
header. Columns and column order may differ between files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from riskloom.operators.joins import Lookup
from riskloom.sources.csv_fields import inferred_type, parse_number, missing_to_null

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear on long strings.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def validate_records(records: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Cast each data record's fields to ``schema`` and flag validation failures.

    ``reason`` is null for a valid record, otherwise the first that applies of ``malformed``,
    ``missing_key`` and ``bad_number``. ``column_name`` is the missing key or the alphabetically
    first column that fails to parse.
    """
    positions = array(*(array_position("header", name) - 1 for name in schema.names))
    parsed_records = _split(records, positions.cast("array<int>").alias("positions"))
    raw_df = parsed_records.select(
        *records.columns,
        "well_formed",
        *(
            get("fields", col("positions")[index]).alias(name)
            for index, name in enumerate(schema.names)
        ),
    )

    numeric_columns = {
        field.name: parse_number(col(field.name), field.dataType.simpleString())
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    first_invalid_column = coalesce(
        *(
            when(col(name).isNotNull() & numeric_columns[name].isNull(), name)
            for name in sorted(numeric_columns)
        )
    )
    column_name = when(col(key).isNull(), key).otherwise(first_invalid_column)
    reason = (
        when(~col("well_formed"), "malformed")
        .when(col(key).isNull(), "missing_key")
        .when(col("column_name").isNotNull(), "bad_number")
    )
    return raw_df.withColumn(
        "column_name", when(col("well_formed"), column_name)
    ).select(
        *records.columns,
        reason.alias("reason"),
        "column_name",
        *(
            numeric_columns[name].alias(name) if name in numeric_columns else name
            for name in schema.names
        ),
    )


def infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer column types and count values and nulls for each file from its well-formed records."""
    field = col("field")
    column_stats = (
        _split(records)
        .select(
            "file_name",
            posexplode(when(col("well_formed"), col("fields"))).alias(
                "position", "field"
            ),
        )
        .groupBy("file_name", "position")
        .agg(
            inferred_type(field).alias("inferred_type"),
            count(field).alias("value_count"),
            count_if(field.isNull()).alias("missing_count"),
        )
    )
    header_columns = _parse_headers(records).select(
        "file_name", posexplode("header").alias("position", "column_name")
    )
    return (
        header_columns.join(column_stats, ["file_name", "position"], "left")
        .fillna({"inferred_type": "double", "value_count": 0, "missing_count": 0})
        .select(
            "file_name",
            "column_name",
            (col("position") + 1).alias("column_position"),
            "inferred_type",
            "value_count",
            "missing_count",
        )
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    names = _split_fields(lower("record_text")).alias("header")
    return records.filter("record_no = 0").select("file_name", names)


def _split(records: DataFrame, *header_exprs: Column) -> DataFrame:
    """Split data records into ``fields`` and add a ``well_formed`` flag and header metadata."""
    headers = _parse_headers(records).select(
        "file_name", size("header").alias("width"), *header_exprs
    )
    text = col("record_text")
    field_count_matches = size("fields").eqNullSafe(col("width"))
    return (
        Lookup.of(headers)
        .attach(records.filter("record_no != 0"), ["file_name"])
        .withColumn(
            "fields",
            transform(_split_fields(text), lambda field: missing_to_null(field)),
        )
        .withColumn("well_formed", text.rlike(_RECORD_PATTERN) & field_count_matches)
    )


def _split_fields(text: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
