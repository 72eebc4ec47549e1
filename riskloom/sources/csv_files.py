"""Read and write CSV files with a header, in the RFC 4180 dialect used by pandas and most tools."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.columns import as_column, quoted, text_literal
from riskloom.operators.tables import require_columns
from riskloom.sources.csv_fields import MISSING_TOKENS, inferred_type, missing_to_null
from riskloom.sources.csv_splits import SplitFiles, parse_record_fields
from riskloom.sources.folders import exists, mark_committed, require_safe_overwrite

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A part file may be read by a single task. This many numeric fields take about 70 MB.
_FIELDS_PER_FILE = 5_000_000
_CORRUPT_RECORD_COLUMN = "_malformed_record"
_VALIDATION_OPTIONS = {
    # Validate each header; otherwise Spark applies the first file's columns to all by position.
    "enforceSchema": False,
    # With column pruning, the parser does not detect records with too few or too many fields.
    "columnPruning": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header. Nulls become empty fields.

    Records per file are capped, so a larger table produces more files regardless of the task count.
    """
    require_safe_overwrite(df.sparkSession, path)
    # Quote nulls in a single-column table; otherwise those records would be blank lines.
    null_value = '""' if len(df.columns) == 1 else ""
    max_records = _FIELDS_PER_FILE // max(len(df.columns), 1)
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    writer = df.write.option(
        "maxRecordsPerFile",
        session_limit if 0 < session_limit < max_records else max_records,
    )
    writer.mode("overwrite").options(**_DIALECT, nullValue=null_value).csv(path)
    mark_committed(df.sparkSession, path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    required: Sequence[str] = (),
    missing: Collection[str] = MISSING_TOKENS,
    multiline: bool = True,
    split: bool = True,
    keep_case: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, using multiple tasks per file.

    ``schema`` assigns types by column name, and unlisted columns remain strings. Without a schema,
    an extra pass infers the types from all non-missing values. In both cases, a field that exactly
    matches a ``missing`` token, quoted or not, becomes null. Column names are matched
    case-insensitively and lowercased unless ``keep_case`` is set. A missing file, a missing
    ``required`` column, a record with the wrong field count or a value that cannot be cast raises
    an error identifying the offending input.

    A pre-scan finds quoted line breaks that cross split boundaries and rejects unclosed quotes. To
    skip it, pass ``multiline=False`` if no field contains a line break, or ``split=False`` if the
    files are numerous or small enough for one task each. All three modes accept and reject the same
    records, except that only the pre-scan detects an unclosed quote.
    """
    raw_df = scan_csv_text(
        spark, path, multiline=multiline, split=split, keep_case=keep_case
    )
    require_columns(_lowercase_columns(raw_df), map(str.lower, required), path)
    return _cast_columns(raw_df, schema, missing)


def scan_csv_columns(
    spark: SparkSession,
    path: str,
    columns: StructType | Sequence[str],
    *,
    missing: Collection[str] = MISSING_TOKENS,
    multiline: bool = True,
    split: bool = True,
    keep_case: bool = False,
) -> DataFrame:
    """Like ``scan_csv``, but select and cast only ``columns``, regardless of header position."""
    schema = columns if isinstance(columns, StructType) else None
    names = [name.lower() for name in (columns if schema is None else schema.names)]
    raw_df = scan_csv_text(
        spark, path, multiline=multiline, split=split, keep_case=keep_case
    )
    require_columns(_lowercase_columns(raw_df), names, path)
    original_names = {name.lower(): name for name in raw_df.columns}
    raw_df = raw_df.selectExpr(*(quoted(original_names[name]) for name in names))
    return _cast_columns(raw_df, schema, missing)


def scan_csv_text(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = True,
    split: bool = True,
    keep_case: bool = False,
) -> DataFrame:
    """Read every column as a raw string; only empty fields become null.

    Empty lines are skipped. Whitespace-only lines are also skipped, except in single-column files.
    """
    names = read_header(spark, path, multiline)
    if not names:
        return spark.range(0).select()
    # Spark's line-based reader would drop whitespace-only values from a single-column file.
    is_single_column = len(names) == 1
    files = (
        SplitFiles.scan(spark, path)
        if split and (multiline or is_single_column)
        else None
    )
    if files and (files.has_line_breaks or is_single_column):
        records = _parse_records(files.records(), names)
    else:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in [*names, _CORRUPT_RECORD_COLUMN]
            ]
        )
        reader = spark.read.options(**_DIALECT, **_VALIDATION_OPTIONS).schema(schema)
        records = reader.csv(
            path, multiLine=not split and (multiline or is_single_column)
        )
    raw_df = _require_well_formed(records)
    return raw_df if keep_case else _lowercase_columns(raw_df)


def read_header(spark: SparkSession, path: str, multiline: bool = True) -> list[str]:
    """Return the column names from the header, preserving case."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no CSV input at {path}")
    header = spark.read.options(**_DIALECT, **_VALIDATION_OPTIONS).csv(
        path, multiLine=multiline
    )
    # Spark assumes that a file's first line ending is used throughout the file.
    return [name.rstrip("\r") for name in header.columns]


def _parse_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse data records, keeping the raw text of malformed ones. Fail on a header mismatch."""
    # Using a generator (explode) parses the fields once, however many filters reference them.
    records = records.withColumn(
        "fields", explode(array(parse_record_fields(col("record_text"))))
    )
    exact_names, lowercase_names = (
        ", ".join(map(text_literal, header))
        for header in (names, map(str.lower, names))
    )
    # Try an exact match first, as a JVM's first lower() call spends a second loading tables.
    data_records = records.where(
        f"""CASE WHEN header_of IS NULL THEN true
                 WHEN fields = array({exact_names}) THEN false
                 WHEN transform(fields, name -> lower(name)) != array({lowercase_names})
                 THEN raise_error(concat('CSV header does not conform: ', header_of)) END"""
    )
    return data_records.selectExpr(
        *(
            f"nullif(get(fields, {i}), '') AS {quoted(name)}"
            for i, name in enumerate(names)
        ),
        f"if(array_size(fields) = {len(names)}, NULL, record_text) AS {_CORRUPT_RECORD_COLUMN}",
    )


def _require_well_formed(records: DataFrame) -> DataFrame:
    """Drop whitespace-only malformed records and fail on any other malformed record."""
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    # Spark disallows querying only the corrupt record column, so reference the first field too.
    is_blank = concat_ws("", corrupt_record, as_column(records.columns[0])).rlike(
        r"\A[\x00-\x20]*\z"
    )
    error = raise_error(
        concat(lit("not as many fields as the header: "), corrupt_record)
    )
    return records.where(
        when(corrupt_record.isNull(), True).when(~is_blank, error)
    ).drop(_CORRUPT_RECORD_COLUMN)


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns))


def _type_names(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _infer_types(raw_df: DataFrame, missing: Collection[str]) -> dict[str, str]:
    fields = raw_df.select(posexplode(array("*")).alias("position", "field"))
    column_type = inferred_type(missing_to_null(col("field"), missing))
    types = dict(fields.groupBy("position").agg(column_type).collect())
    return {
        name.lower(): types.get(i, "double") for i, name in enumerate(raw_df.columns)
    }


def _cast_columns(
    raw_df: DataFrame, schema: StructType | None, missing: Collection[str]
) -> DataFrame:
    if isinstance(missing, str):
        raise TypeError("missing takes a list of tokens, not one string")
    if "" not in missing:
        raw_df = raw_df.fillna("")
    types = _infer_types(raw_df, missing) if schema is None else _type_names(schema)
    cast_exprs = (
        _cast_expression(name, types.get(name.lower(), "string"), missing)
        for name in raw_df.columns
    )
    return raw_df.selectExpr(*cast_exprs)


def _cast_expression(name: str, type_name: str, missing: Collection[str]) -> str:
    field = quoted(name)
    is_present = (
        f"{field} NOT IN ({', '.join(map(text_literal, missing))})"
        if missing
        else "true"
    )
    if type_name == "string":
        return f"CASE WHEN {is_present} THEN {field} END AS {field}"
    text = field
    if type_name.endswith("int"):
        # pandas writes integer columns that contain nulls as floats.
        text = (
            f"if(endswith({field}, '.0'), left({field}, length({field}) - 2), {field})"
        )
    sanitized_name = re.sub(r"[^\w .-]", "?", name)
    error = f"raise_error(concat('column {sanitized_name} needs {type_name}, not: ', {field}))"
    value = f"coalesce(try_cast({text} AS {type_name}), {error})"
    if type_name in ("double", "float"):
        value = f"nanvl({value}, NULL)"
    return f"CASE WHEN {is_present} THEN {value} END AS {field}"
