"""Tests for the file-to-file jobs, using the edge-case tables exported to CSV with pandas."""

from math import inf

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.cli import main
from riskloom.operators.joins import has_hot_value
from riskloom.plans import build
from riskloom.plans.applications_sql import APPLICATION_FEATURES
from riskloom.plans.history_features import history_features
from riskloom.plans.history_features_sql import HISTORY_FEATURES
from riskloom.sources.csv_files import scan_csv, write_csv
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_rows,
    run_sql,
    session_settings,
)


@pytest.fixture
def inputs(awkward_dir, tmp_path):
    for name in build.INPUT_TABLES:
        pdf = pd.read_parquet(
            f"{awkward_dir}/{name}.parquet", dtype_backend="numpy_nullable"
        )
        pdf.rename(columns=str.upper).to_csv(tmp_path / f"{name}.csv", index=False)
    return tmp_path


def describe_features(name, features):
    values = [value for column in features.columns for value in column.to_pylist()]
    inf_count = values.count(inf) + values.count(-inf)
    return (
        name,
        len(features),
        len(features),
        features.num_columns,
        values.count(None),
        inf_count,
    )


def test_each_job_writes_expected_features(spark, awkward_dir, inputs):
    train_path, test_path, bureau_path, balances_path = (
        str(inputs / f"{name}.csv") for name in build.INPUT_TABLES
    )
    extra_column_pdf = pd.read_csv(test_path, dtype=str).assign(
        **{"BRANCH.CODE": "007"}
    )
    extra_column_pdf.to_csv(test_path, index=False)

    application_output = build.run_application_job(
        spark, train_path, test_path, str(inputs / "first")
    )
    assert (application_output.rows, application_output.columns) == (323, 180)
    application_df = application_output.read(spark)
    assert_matches_sql(
        application_df.drop("branch.code"), awkward_dir, APPLICATION_FEATURES
    )
    assert dict(application_df.select("type", "`branch.code`").collect()) == {
        1: None,
        0: "007",
    }

    history_output = build.run_history_job(
        spark,
        application_output.path,
        bureau_path,
        balances_path,
        str(inputs / "second"),
    )
    assert (history_output.rows, history_output.columns) == (323, 26)
    assert_matches_sql(history_output.read(spark), awkward_dir, HISTORY_FEATURES)


def write_combined_applications(input_dir):
    """Write train and test applications, with multiline notes, to one CSV and return its path."""
    pdfs = (
        pd.read_csv(input_dir / f"{name}.csv", dtype=str)
        for name in build.INPUT_TABLES[:2]
    )
    pd.concat(pdfs).to_csv(input_dir / "applications.csv", index=False)
    return str(input_dir / "applications.csv")


def test_single_applicant_file_is_split_across_partitions(spark, awkward_dir, inputs):
    applications_path = write_combined_applications(inputs)
    other_paths = [
        str(inputs / name) for name in ("bureau.csv", "bureau_balance.csv", "out")
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        applicants_df = build.scan_applicants(spark, applications_path)
        partition_sizes = [
            size
            for _, size in applicants_df.groupBy(spark_partition_id()).count().collect()
        ]
        output = build.run_history_job(spark, applications_path, *other_paths)
    assert sum(partition_sizes) == 323 and max(partition_sizes) < 323 / 6
    assert_matches_sql(output.read(spark), awkward_dir, HISTORY_FEATURES)


@pytest.mark.parametrize("parts, is_split", [(1, True), (2, True), (16, False)])
def test_splits_part_files_only_when_file_count_is_low(
    spark, tmp_path, parts, is_split
):
    df = spark.range(0, 160, 1, parts).selectExpr(
        "id AS sk_id_curr", "'two\\nlines' AS note"
    )
    write_csv(df, str(tmp_path))
    applicants_df = build.scan_applicants(spark, str(tmp_path))
    assert ("FileScan csv" not in get_physical_plan(applicants_df)) == is_split
    assert sorted(applicants_df.collect()) == [(i,) for i in range(160)]


def test_cli_accepts_missing_value_tokens(spark, awkward_dir, inputs):
    balances_path = str(inputs / "bureau_balance.csv")
    output_path = str(inputs / "out")
    pd.read_csv(balances_path, dtype=str).to_csv(
        balances_path, index=False, na_rep="#N/A"
    )
    command = [
        "history",
        write_combined_applications(inputs),
        str(inputs / "bureau.csv"),
        balances_path,
    ]
    main([*command, output_path, "--missing", "", "#N/A"])
    output_df = scan_csv(
        spark, output_path, history_features(spark, awkward_dir).schema
    )
    assert_matches_sql(output_df, awkward_dir, HISTORY_FEATURES)


def test_keep_case_preserves_input_header_case_in_outputs(spark, inputs):
    csv_options = build.CsvOptions(keep_case=True)
    build.build_features(spark, str(inputs), str(inputs / "out"), style=csv_options)
    application_cols, history_cols = (
        list(pd.read_csv(next((inputs / "out" / name).glob("*.csv")), nrows=0))
        for name in ("application_eng", "bureau_eng")
    )
    assert {"OFFICER_NOTE", "type", "days_employed_percentage"} < set(application_cols)
    assert application_cols[-1] == "OCCUPATION_TYPE_mean_EXT_SOURCE_3_abs_diff"
    assert history_cols[:2] == ["SK_ID_CURR", "last_6_bureau_balance_dpd_level_sum"]


def test_build_resumes_only_from_complete_application_output(
    spark, awkward_dir, inputs
):
    expected = [
        describe_features(
            "application_eng", run_sql(awkward_dir, APPLICATION_FEATURES)
        ),
        describe_features("bureau_eng", run_sql(awkward_dir, HISTORY_FEATURES)),
    ]

    def resume_build():
        report_df = build.build_features(
            spark, str(inputs), str(inputs / "out"), resume=True
        )
        assert sorted(report_df.collect()) == expected
        return sorted((inputs / "out" / "application_eng").glob("*.csv"))

    part_files = resume_build()
    assert resume_build() == part_files
    part_files[0].unlink()
    assert not set(resume_build()) & set(part_files)


def test_reports_missing_inputs_before_writing_output(spark, inputs):
    (inputs / "bureau_balance.csv").write_text("SK_ID_BUREAU,MONTHS_BALANCE\n1,0\n")
    with pytest.raises(ValueError, match="bureau_balance.csv has no column status"):
        build.build_features(spark, str(inputs), str(inputs / "out"))
    (inputs / "application_test.csv").unlink()
    with pytest.raises(FileNotFoundError, match="application_test.csv"):
        build.build_features(spark, str(inputs), str(inputs / "out"))
    assert not (inputs / "out").exists()


def test_rejects_partially_written_applications(spark, inputs):
    (inputs / "partial").mkdir()
    (inputs / "partial" / "part-0.csv").write_text("sk_id_curr\n1\n")
    paths = [
        str(inputs / name)
        for name in ("partial", "bureau.csv", "bureau_balance.csv", "out")
    ]
    with pytest.raises(ValueError, match="not completely written"):
        build.run_history_job(spark, *paths)


@pytest.mark.parametrize("is_hot", [False, True])
def test_loan_file_is_parsed_once(spark, awkward_dir, inputs, monkeypatch, is_hot):
    parsed_count = spark.sparkContext.accumulator(0)
    original_scan_loans = build._scan_loans

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def scan_loans_spy(*args):
        loans_df = original_scan_loans(*args)
        return loans_df.mapInArrow(count_rows, loans_df.schema)

    def fake_has_hot_value(*args):
        has_hot_value(*args)
        return is_hot

    monkeypatch.setattr(build, "_scan_loans", scan_loans_spy)
    monkeypatch.setattr(
        "riskloom.plans.history_features.has_hot_value", fake_has_hot_value
    )
    other_paths = [
        str(inputs / name) for name in ("bureau.csv", "bureau_balance.csv", "out")
    ]
    output = build.run_history_job(
        spark, write_combined_applications(inputs), *other_paths
    )
    assert parsed_count.value == len(read_rows(awkward_dir, "bureau"))
    assert_matches_sql(output.read(spark), awkward_dir, HISTORY_FEATURES)


def test_handles_duplicate_orphaned_and_missing_loans(spark, tmp_path):
    paths = [tmp_path / name for name in ("applications", "bureau", "balances", "out")]
    paths[0].write_text("sk_id_curr\n1\n2\n3\n")
    paths[2].write_text("sk_id_bureau,months_balance,status\n10,-1,2\n11,-1,5\n")

    def compute_dpd_level_sums(loans_csv):
        paths[1].write_text(f"sk_id_bureau,sk_id_curr\n{loans_csv}")
        output_df = build.run_history_job(spark, *map(str, paths)).read(spark)
        return dict(
            output_df.select(
                "sk_id_curr", "last_6_bureau_balance_dpd_level_sum"
            ).collect()
        )

    # The malformed ID is synthetic. Its loan has no applicant, so the ID is never cast.
    assert compute_dpd_level_sums("10,1\n10,1\n,2\n11,\nunreadable,\n") == {
        1: 4,
        2: 0,
        3: None,
    }
    assert compute_dpd_level_sums("") == {1: None, 2: None, 3: None}
