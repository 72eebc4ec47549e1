"""Tests for raw CSV ingestion. The records are synthetic and include deliberately invalid ones."""

import csv
import io
from collections import Counter
from math import inf

from riskloom.plans.ingest import (
    DELIVERY_SCHEMA,
    application_csv_ingest,
    application_csv_quarantine,
    application_csv_schema_inference,
)
from tests.support import read_rows, write_table

LONG_NOTE = 'say "no", ' * 4000
HEADER = "OFFICER_NOTE,SK_ID_CURR,DAYS_BIRTH,AMT_CREDIT"
VALID_RECORDS = {
    '" a,""b""\\\nc ",1,-5,2.5e5': (' a,"b"\\\nc ', 1, -5, 250000),
    '"NA",+2,"-2147483648",-inf': (None, 2, -(2**31), -inf),
    "XNA,3,N/A,Infinity": ("XNA", 3, None, inf),
    "XNA,3,N/A,-Infinity": ("XNA", 3, None, -inf),
    '"",004,null,.5': (None, 4, None, 0.5),
    "na,5,,NaN": ("na", 5, None, None),
    '"' + LONG_NOTE.replace('"', '""') + '",6,7,8.': (LONG_NOTE, 6, 7, 8),
}
INVALID_RECORDS = {
    '"cut short,7,1,1': ("malformed", None),
    '"closed" early,7,1,1': ("malformed", None),
    'stray"quote,7,1,1': ("malformed", None),
    "a,7,1": ("malformed", None),
    "a,7,1,1,": ("malformed", None),
    "": ("malformed", None),
    "a,NA,x,x": ("missing_key", "sk_id_curr"),
    "a,7,2147483648,1": ("bad_number", "days_birth"),
    "a,7,2.0,1": ("bad_number", "days_birth"),
    "a,7.0,1, 1": ("bad_number", "amt_credit"),
    'a,7,"1\n",1': ("bad_number", "days_birth"),
    "a,7,1,1d": ("bad_number", "amt_credit"),
    "a,9223372036854775808,1,1": ("bad_number", "sk_id_curr"),
}
FILES = {
    "sound.csv": [HEADER, *VALID_RECORDS],
    "faulty.csv": [HEADER, *INVALID_RECORDS],
    "other.csv": ['"TARGET",SK_ID_CURR', "1,8", "1,8"],
    "empty.csv": ["SK_ID_CURR"],
}


def write_input_files(data_dir, files):
    records = [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, texts in files.items()
        for record_no, text in enumerate(texts)
    ]
    write_table(data_dir, "application_csv", records[::-1])
    return str(data_dir)


def test_valid_records_are_cast_by_header_name(spark, at_scale, tmp_path):
    loaded = sorted(
        application_csv_ingest(spark, write_input_files(tmp_path, FILES)).collect()
    )
    assert [row[:4] for row in loaded[:2]] == [
        ("other.csv", 1, 8, 1),
        ("other.csv", 2, 8, 1),
    ]
    fields = [
        (r.officer_note, r.sk_id_curr, r.days_birth, r.amt_credit) for r in loaded[2:]
    ]
    assert fields == list(VALID_RECORDS.values())


def test_invalid_records_are_quarantined_with_first_failure_reason(spark, tmp_path):
    data_dir = write_input_files(tmp_path, FILES)
    output_dir = str(tmp_path / "out")
    application_csv_quarantine(spark, data_dir, output_dir)
    rejected = sorted(application_csv_quarantine(spark, data_dir, output_dir).collect())
    assert [(r.record_text, (r.reason, r.column_name)) for r in rejected] == list(
        INVALID_RECORDS.items()
    )


def test_rerun_ingests_only_new_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    application_csv_ingest(spark, write_input_files(tmp_path, FILES), output_dir)
    data_dir = write_input_files(tmp_path, FILES | {"late.csv": ["SK_ID_CURR", "9"]})
    assert (
        application_csv_ingest(spark, data_dir, output_dir).count()
        == len(VALID_RECORDS) + 3
    )
    rejected = spark.read.parquet(f"{output_dir}/rejected_records").collect()
    assert sorted(row.record_text for row in rejected) == sorted(INVALID_RECORDS)


def test_inferred_types(spark, tmp_path):
    actual = application_csv_schema_inference(
        spark, write_input_files(tmp_path, FILES)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("empty.csv", "sk_id_curr", 1, "double", 0, 0),
        ("faulty.csv", "amt_credit", 4, "string", 7, 0),
        ("faulty.csv", "days_birth", 3, "string", 7, 0),
        ("faulty.csv", "officer_note", 1, "string", 7, 0),
        ("faulty.csv", "sk_id_curr", 2, "double", 6, 1),
        ("other.csv", "sk_id_curr", 2, "bigint", 2, 0),
        ("other.csv", "target", 1, "bigint", 2, 0),
        ("sound.csv", "amt_credit", 4, "double", 6, 1),
        ("sound.csv", "days_birth", 3, "bigint", 3, 4),
        ("sound.csv", "officer_note", 1, "string", 5, 2),
        ("sound.csv", "sk_id_curr", 2, "bigint", 7, 0),
    ]


def parse_record(header, text):
    """Parse a record into typed fields with Python's CSV reader, or return None if invalid."""
    converters = {"long": int, "integer": int, "double": float, "string": str}
    try:
        (fields,) = csv.reader(io.StringIO(text, newline=""), strict=True)
        values = {
            name: converters[DELIVERY_SCHEMA[name].dataType.typeName()](field)
            for name, field in zip(header.lower().split(","), fields, strict=True)
            if field not in ("", "NA", "N/A", "NaN", "null")
        }
    except (csv.Error, ValueError):
        return None
    return (
        tuple(map(values.get, DELIVERY_SCHEMA.names))
        if "sk_id_curr" in values
        else None
    )


def test_full_ingest_matches_python_csv_reader(spark, large_dir):
    records = [tuple(row.values()) for row in read_rows(large_dir, "application_csv")]
    headers = {name: text for name, idx, text in records if idx == 0}
    parsed = {
        (name, idx): parse_record(headers[name], text)
        for name, idx, text in records
        if idx > 0
    }

    loaded = Counter(map(tuple, application_csv_ingest(spark, large_dir).collect()))
    assert loaded == Counter(
        (*key, *fields) for key, fields in parsed.items() if fields
    )
    rejected = Counter(
        row[:2] for row in application_csv_quarantine(spark, large_dir).collect()
    )
    assert rejected == Counter(key for key, fields in parsed.items() if not fields)
