"""Tests for reading and writing CSV files. All file contents are synthetic."""

import random
from math import inf

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from riskloom.sources.csv_files import scan_csv, scan_csv_columns, write_csv
from riskloom.sources.inputs import local_table
from tests.support import session_settings

TEXTS = [
    'x "q", y',
    " out ",
    "a\nb",
    "a\r\nb\r",
    "\\",
    '\\"',
    '"',
    "#1",
    "ж",
    "n" * 50000,
    None,
]
NUMBERS = [
    inf,
    -inf,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
    2.5e-7,
    1e23,
    -1.0,
    0.0,
    7.0,
    None,
]


def write_csv_file(directory, text, filename="input.csv"):
    path = directory / filename
    path.write_bytes(text.encode())
    return str(path)


def test_round_trip_is_lossless_and_overwrites_previous_output(spark, tmp_path):
    rows = [(i, *values) for i, values in enumerate(zip(TEXTS, NUMBERS, strict=True))]
    df = local_table(spark, rows, "id int, `free.text` string, number double")
    path = str(tmp_path / "out")
    write_csv(df.limit(2), path)
    write_csv(df, path)
    assert sorted(map(tuple, scan_csv(spark, path, df.schema).collect())) == rows

    output_pdf = pd.concat(
        pd.read_csv(part, dtype=str) for part in (tmp_path / "out").glob("*.csv")
    )
    assert set(output_pdf["free.text"].dropna()) == set(TEXTS[:-1])
    assert set(map(float, output_pdf["number"].dropna())) == set(NUMBERS[:-1])


def test_round_trip_preserves_random_special_characters(spark, tmp_path):
    rng = random.Random(9)
    alphabet = 'a ",#\\\n\r\t\0\N{LINE SEPARATOR}\N{GRINNING FACE}'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = list(zip(range(2000), texts[::2], texts[1::2], strict=True))
    df = local_table(spark, rows, "id int, a string, b string")
    write_csv(df, str(tmp_path))
    assert sorted(scan_csv(spark, str(tmp_path), df.schema).collect()) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_infers_schema_from_all_rows(spark, tmp_path, line_end):
    lines = [
        "ID,X,CODE,VOID",
        "1,inf,XNA,NA",
        "2,-Infinity,7,",
        "null,2,N/A,NaN",
        "4,-inf,8,null",
    ]
    df = scan_csv(spark, write_csv_file(tmp_path, line_end.join(lines)))
    assert dict(df.dtypes) == {
        "id": "bigint",
        "x": "double",
        "code": "string",
        "void": "double",
    }
    assert [tuple(row) for row in df.collect()] == [
        (1, inf, "XNA", None),
        (2, -inf, "7", None),
        (None, 2, None, None),
        (4, -inf, "8", None),
    ]


@pytest.mark.parametrize(
    "note, declared",
    [
        ('a ""b""', {"multiline": False}),
        ('a ""b""', {}),
        ('a ""b""\nc', {}),
        ('a ""b""\nc', {"split": False}),
    ],
)
def test_file_is_split_across_partitions_unless_disabled(
    spark, tmp_path, note, declared
):
    path = write_csv_file(
        tmp_path, "id,note\n" + "".join(f'{i},"{note}"\n' for i in range(200))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = scan_csv(spark, path, **declared)
        rows = df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, note.replace('""', '"')) for i in range(200)
    ]
    assert (len({row.task for row in rows}) > 1) == declared.get("split", True)


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
@pytest.mark.parametrize("schema", [None, "count bigint, amount double"])
def test_supports_custom_missing_value_tokens(spark, tmp_path, schema, note):
    missing_tokens = ["", "NULL", "#N/A", "it's \\N", "${x}"]
    non_null_values = ["XNA", "NA", "Null", " NULL", "#N/A?", note]
    lines = [f'{token},"{token}",{token}' for token in missing_tokens]
    lines += [f'{2**62 + 1},0.1,"{text}"' for text in non_null_values]
    path = write_csv_file(tmp_path, "\n".join(["count,amount,note", *lines]))
    df = scan_csv(
        spark, path, schema and StructType.fromDDL(schema), missing=missing_tokens
    )
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string"]
    assert df.collect() == [(None,) * 3] * 5 + [
        (2**62 + 1, 0.1, text) for text in non_null_values
    ]


def test_only_configured_tokens_are_read_as_null(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b\nNA,\nn/a,1\n")
    assert scan_csv(spark, path).collect() == [(None, None), ("n/a", 1)]
    assert scan_csv(spark, path, missing=[]).collect() == [("NA", ""), ("n/a", "1")]
    assert scan_csv_columns(spark, path, ["a"], missing=["n/a"]).collect() == [
        ("NA",),
        (None,),
    ]
    with pytest.raises(Exception, match="column a needs int, not: NA"):
        scan_csv(spark, path, StructType.fromDDL("a int"), missing=["n/a"]).collect()
    with pytest.raises(TypeError, match="list of tokens"):
        scan_csv(spark, path, missing="NULL")


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("record", ["2", "3,y,4,5", ",", '""'])
def test_rejects_wrong_field_count_regardless_of_multiline(
    spark, tmp_path, multiline, record
):
    path = write_csv_file(tmp_path, f"a,b,c\n1,x,2\n{record}\n")
    with pytest.raises(Exception, match=f"not as many fields as the header: {record}"):
        scan_csv_columns(
            spark, path, StructType.fromDDL("c int"), multiline=multiline
        ).count()


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "text, values",
    [
        ("a\nx\n \n\ny\n", ["x", " ", "y"]),
        ("a,b\nx,1\n \n\n\t\ny,2\n , \n,\n ", ["x", "y", " ", None]),
        ("\na,b\r\nx,1\r\n \r\n", ["x"]),
    ],
)
def test_blank_line_handling_is_independent_of_multiline(
    spark, tmp_path, multiline, text, values
):
    df = scan_csv(
        spark, write_csv_file(tmp_path, text), StructType(), multiline=multiline
    )
    assert [row.a for row in df.collect()] == values


@pytest.mark.parametrize("kind, value", [("int", 1), ("string", " ")])
def test_single_column_round_trip_preserves_nulls(spark, tmp_path, kind, value):
    rows = [(value,), (None,), (value,)]
    df = local_table(spark, rows, f"x {kind}").coalesce(1)
    write_csv(df, str(tmp_path))
    assert scan_csv(spark, str(tmp_path), df.schema).collect() == rows


def test_keep_case_preserves_header_case(spark, tmp_path):
    path = write_csv_file(tmp_path, "ID,Note\n1,x\n")
    df = scan_csv(
        spark, path, StructType.fromDDL("id int"), required=["note"], keep_case=True
    )
    assert df.first().asDict() == {"ID": 1, "Note": "x"}
    assert scan_csv_columns(spark, path, ["id"], keep_case=True).first().asDict() == {
        "ID": 1
    }


def test_columns_are_read_by_name(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b,c\nnot a number,2,3\n")
    assert scan_csv_columns(spark, path, ["C", "b"]).first().asDict() == {
        "c": 3,
        "b": 2,
    }


def test_integer_columns_accept_whole_number_decimals(spark, tmp_path):
    schema = StructType.fromDDL("a int")
    df = scan_csv(spark, write_csv_file(tmp_path, "a\n-25.0\n10\n"), schema)
    assert df.collect() == [(-25,), (10,)]
    with pytest.raises(Exception, match="column a needs int, not: 1.5"):
        scan_csv(spark, write_csv_file(tmp_path, "a\n1.5\n"), schema).collect()


def test_errors_identify_invalid_file_column_or_value(spark, tmp_path):
    path = write_csv_file(tmp_path, "a,b\n1,84 500\n")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scan_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="input.csv has no column c, d"):
        scan_csv(spark, path, required=["a", "c", "d"])
    with pytest.raises(Exception, match="column b needs double, not: 84 500"):
        scan_csv(spark, path, StructType.fromDDL("b double")).collect()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "first.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "second.csv")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv_columns(spark, str(tmp_path), ["a"]).collect()


def test_does_not_overwrite_unrelated_files(spark, tmp_path):
    existing_file = write_csv_file(tmp_path, "a\n1\n")
    for path in (existing_file, str(tmp_path)):
        with pytest.raises(FileExistsError, match="input.csv"):
            write_csv(spark.range(1), path)
    assert (tmp_path / "input.csv").read_text() == "a\n1\n"


def test_large_partition_is_written_as_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskloom.sources.csv_files._FIELDS_PER_FILE", 50)
    notes_df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "concat('line', chr(10), id) AS note"
    )
    write_csv(notes_df, str(tmp_path / "notes"))
    assert len(list(tmp_path.glob("notes/part-*"))) == 4
    output_df = scan_csv(spark, str(tmp_path / "notes"), notes_df.schema, split=False)
    assert sorted(output_df.collect()) == notes_df.collect()
