"""Tests for splitting CSV files at record boundaries. All file contents are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from riskloom.sources.csv_files import scan_csv, scan_csv_columns, scan_csv_text
from riskloom.sources.csv_splits import SplitFiles
from tests.support import get_physical_plan, session_settings
from tests.test_csv_files import write_csv_file

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
NOTES = [
    (i, f'says "{i}",\n{i},like a record,0\n' * (i % 4) + "end") for i in range(90)
]


def write_notes_file(directory, bad_record=""):
    """Write ``NOTES`` as mostly multiline CSV records, inserting ``bad_record`` in the middle."""
    records = [f'{i},"' + note.replace('"', '""') + '",x\n' for i, note in NOTES]
    return write_csv_file(
        directory,
        "".join(["ID,NOTE,OTHER\n", *records[:45], bad_record, *records[45:]]),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_split_boundaries(
    spark, at_scale, tmp_path, line_end
):
    rng = random.Random(len(line_end))
    alphabet = 'aж "",,\\\n\n\r\0\N{LINE SEPARATOR}'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(800)]
    texts[400] = "1,looks like,a record\n" * 200
    rows = [
        (str(i), rng.choice(["x", '5" disk', 'a""']), text)
        for i, text in enumerate(texts)
    ]
    records = [
        f'{i},{unquoted},"' + text.replace('"', '""') + '"'
        for i, unquoted, text in rows
    ]
    path = write_csv_file(tmp_path, line_end.join(["id,bare,note", *records]))
    with session_settings(spark, SMALL_SPLITS_CONF):
        actual = (
            scan_csv_text(spark, path, split=True)
            .select("*", spark_partition_id())
            .collect()
        )
    assert sorted(row[:3] for row in actual) == sorted(rows)
    assert len({row[3] for row in actual}) > 1


def test_each_file_has_one_header(spark, tmp_path):
    write_csv_file(tmp_path, '\na\r\n\r\n"x\n\ny"\na', "first.csv")
    write_csv_file(tmp_path, '"b\nc"\n1\n', "second.csv")
    records = SplitFiles.scan(spark, str(tmp_path)).records().collect()
    actual = sorted((text, (name or "").rpartition("/")[2]) for text, name in records)
    headers = [('"b\nc"', "second.csv"), ("a", "first.csv")]
    assert actual == sorted([*headers, ('"x\n\ny"', ""), ("a", ""), ("1", "")])


def test_scan_csv_columns_reads_one_file_in_multiple_partitions(spark, tmp_path):
    path = write_notes_file(tmp_path)
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = scan_csv_columns(spark, path, StructType.fromDDL("id int, note string"))
    # Spark would now pick different split boundaries, as it does when the executor count changes.
    rows = df.select("*", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == NOTES
    assert len({row[2] for row in rows}) > 5


def test_only_records_spanning_splits_are_shuffled(spark, tmp_path):
    path = write_notes_file(tmp_path)
    assert "Exchange" not in get_physical_plan(scan_csv_text(spark, path))
    with session_settings(spark, SMALL_SPLITS_CONF):
        files = SplitFiles.scan(spark, path)
    num_splits = files.lines.select("split").distinct().count()
    partition_ids = [
        pid for (pid,) in files.records().select(spark_partition_id()).collect()
    ]
    assert (
        0 < sum(pid >= num_splits for pid in partition_ids) == files.seams < num_splits
    )


def test_lines_are_sent_to_python_once_without_file_name(spark, tmp_path):
    with session_settings(spark, SMALL_SPLITS_CONF):
        files = SplitFiles.scan(spark, write_notes_file(tmp_path))
    (udf_args,) = re.findall(
        r"MapInArrow \w+\((.*?)\)", get_physical_plan(files.records())
    )
    assert files.seams > 0
    assert re.findall(r"(\w+)#", udf_args) == [
        "line",
        "header_of",
        "opens",
        "stays_open",
    ]


@pytest.mark.parametrize("compiled", [True, False])
@pytest.mark.parametrize("end", ["", "\n"])
def test_multiple_multiline_fields_are_reassembled_across_splits(
    spark, tmp_path, end, compiled
):
    # When the second field of text ends with a newline, no line unambiguously ends a record.
    rows = [
        (str(i), "a" + "\nz" * (1 + i % 7), "b" + "\ny" * (i % 40) + end)
        for i in range(200)
    ]
    rows[90] = ("90", "x" + "\n" * 2000 + "z", "b\n" * 900 + "y" + end)
    path = write_csv_file(
        tmp_path, "id,a,b\n" + "".join('{},"{}","{}"\n'.format(*row) for row in rows)
    )
    codegen_conf = {
        "spark.sql.codegen.wholeStage": str(compiled),
        "spark.sql.codegen.factoryMode": "FALLBACK" if compiled else "NO_CODEGEN",
    }
    with session_settings(spark, SMALL_SPLITS_CONF | codegen_conf):
        assert sorted(scan_csv_text(spark, path).collect()) == sorted(rows)


def test_header_can_span_splits(spark, tmp_path):
    header = 'id,"' + "long\n" * 400 + 'name"'
    path = write_csv_file(tmp_path, f"\n{header}\n1,x\n")
    with session_settings(spark, SMALL_SPLITS_CONF):
        records = SplitFiles.scan(spark, path).records().collect()
    assert sorted((text, bool(name)) for text, name in records) == [
        ("1,x", False),
        (header, True),
    ]


def test_file_without_quoted_newlines_is_parsed_in_jvm(spark, tmp_path):
    df = scan_csv_text(spark, write_csv_file(tmp_path, 'a,b\n"x,y",5" disk\n'))
    assert "Arrow" not in get_physical_plan(df)
    assert df.collect() == [("x,y", '5" disk')]


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize(
    "fault, message",
    [
        ('7,"a\nb"\n', "not as many fields as the header: 7,"),
        ('7,"a\nb",x,y\n', "not as many fields as the header: 7,"),
        ('seven,"a\nb",x\n', "column id needs int, not: seven"),
    ],
)
def test_scan_csv_columns_rejects_bad_records_split_or_unsplit(
    spark, tmp_path, split, fault, message
):
    path = write_notes_file(tmp_path, fault)
    with session_settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        Exception, match=message
    ):
        scan_csv_columns(
            spark, path, StructType.fromDDL("id int"), split=split
        ).collect()


@pytest.mark.parametrize("following", [0, 2000])
def test_unclosed_quote_is_rejected_before_record_assembly(spark, tmp_path, following):
    valid_csv = "a,b\n" + '1,"x\ny"\n' * 300
    path = write_csv_file(tmp_path, valid_csv + '2,"cut short\n' + "3,z\n" * following)
    message = f"input.csv never closes a quote .* byte {len(valid_csv) // 700 * 700}"
    with session_settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        ValueError, match=message
    ):
        scan_csv(spark, path, StructType())


@pytest.mark.parametrize(
    "text",
    [
        'a\nx\n \n\n""\ny\n',
        "a,b\nx,1\n \n\n\t\ny,2\n , \n,\n ",
        "\r\na,b\r\nx,1\r\n \r\n",
        '\N{BOM}"A.b",c,d,e\n#1,"x"y, "z",""\n',
        "a,b\n",
        "a,b\rx,1\ry,2\r",
        'a,b\n"x?y",1\nx?y,2\n3,x?y\n'.replace("?", chr(0xFFFF)),
    ],
)
@pytest.mark.parametrize("line_break", [False, True])
def test_split_and_unsplit_reads_match_on_edge_cases(spark, tmp_path, text, line_break):
    if line_break:
        line_end = re.search(r"\r\n?|\n", text)[0]
        num_commas = text.split()[0].count(",")
        text += line_end + '"two\nlines"' + "," * num_commas
    path = write_csv_file(tmp_path, text)
    unsplit_df, split_df = (
        scan_csv_text(spark, path, split=split) for split in (False, True)
    )
    assert split_df.columns == unsplit_df.columns
    assert sorted(split_df.collect(), key=repr) == sorted(
        unsplit_df.collect(), key=repr
    )


@pytest.mark.parametrize("note", ["2", "2\r\n3"])
def test_mixed_line_endings_are_supported(spark, tmp_path, note):
    df = scan_csv_text(
        spark, write_csv_file(tmp_path, f'\na,b\r\nx,1\r\n \r\ny,"{note}"\n')
    )
    assert (df.columns, sorted(df.collect())) == (["a", "b"], [("x", "1"), ("y", note)])


@pytest.mark.parametrize("split, last", [(False, "4"), (True, "4"), (True, '"4\n5"')])
def test_empty_and_duplicate_column_names_are_rejected(spark, tmp_path, split, last):
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv_text(
            spark, write_csv_file(tmp_path, f"a,,c,c\n1,2,3,{last}\n"), split=split
        ).collect()


@pytest.mark.parametrize("note", ["x", '"x\ny"'])
@pytest.mark.parametrize("record", ["2", "3,y,4,5"])
def test_wrong_field_count_is_rejected(spark, tmp_path, record, note):
    path = write_csv_file(tmp_path, f"a,b,c\n1,{note},2\n{record}\n")
    with pytest.raises(Exception, match=f"not as many fields as the header: {record}"):
        scan_csv(spark, path, StructType()).select("c").count()


@pytest.mark.parametrize("last", ["4", '"4\n5"'])
@pytest.mark.parametrize("other", ["b,a\n2,1\n", "a,b,c\n"])
def test_files_with_mismatched_headers_are_rejected(spark, tmp_path, other, last):
    write_csv_file(tmp_path, f"a,b\n1,2\n3,{last}\n", "first.csv")
    write_csv_file(tmp_path, other, "second.csv")
    with pytest.raises(
        Exception, match="CSV header does not conform|CSV header is not equal"
    ):
        scan_csv_text(spark, str(tmp_path)).collect()


def test_header_matching_is_case_insensitive(spark, tmp_path):
    write_csv_file(tmp_path, 'a,É\n1,"2\n3"\n', "first.csv")
    write_csv_file(tmp_path, "A,é\n4,5\n", "second.csv")
    assert sorted(scan_csv_text(spark, str(tmp_path)).collect()) == [
        ("1", "2\n3"),
        ("4", "5"),
    ]
