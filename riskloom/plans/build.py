"""The two CSV-to-CSV feature jobs and the pipeline that runs them in order."""

import logging
import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StringType, StructType

from riskloom.functions.columns import quoted
from riskloom.operators.joins import assemble_features
from riskloom.operators.tables import drop_columns, sentinel_to_null
from riskloom.plans.applications import (
    COHORT_KEYS,
    EMPLOYER,
    OCCUPATION,
    NULL_SENTINELS,
    TYPE,
    engineer_applications,
    read_applications,
    row_features,
    union_applications,
)
from riskloom.plans.history_features import borrower_features
from riskloom.session import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
    sized_session,
)
from riskloom.sources import folders
from riskloom.sources.csv_fields import MISSING_TOKENS
from riskloom.sources.csv_files import (
    read_header,
    scan_csv,
    scan_csv_columns,
    scan_csv_text,
    write_csv,
)
from riskloom.sources.schemas import (
    APPLICANT,
    LOAN,
    NUMERIC_COLUMNS,
    SCHEMAS,
    TARGET,
    TEXT_COLUMNS,
    select_schema_fields,
)

INPUT_TABLES = ("application_train", "application_test", "bureau", "bureau_balance")
APPLICATION_OUTPUT = "application_eng"
HISTORY_OUTPUT = "bureau_eng"

# Approximate size of one balance report as a CSV line.
_REPORT_BYTES = 14

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """A folder of CSV files written by a job."""

    path: str
    schema: StructType
    rows: int

    @property
    def columns(self) -> int:
        """The number of columns."""
        return len(self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output back. Part files need no splitting, as each was written by one task."""
        has_text = any(isinstance(field.dataType, StringType) for field in self.schema)
        options = {"multiline": has_text, "split": False, "keep_case": True}
        return scan_csv(spark, self.path, self.schema, missing=[""], **options)


@dataclass(frozen=True)
class CsvOptions:
    """Options for parsing the CSV inputs and formatting the outputs.

    Disable ``multiline`` if no application field contains a line break; the files are then split
    across tasks without scanning for record boundaries, like the loan and balance files. With
    ``keep_case``, input columns keep the case used in the header, including within cohort feature
    names. ``missing`` lists the tokens parsed as null in every input.
    """

    multiline: bool = True
    keep_case: bool = False
    missing: tuple[str, ...] = MISSING_TOKENS


def run_application_job(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    output: str,
    style: CsvOptions = CsvOptions(),
) -> JobOutput:
    """Write the application features as CSV. Unknown input columns pass through unchanged."""
    features = engineer_applications(
        _scan_applications(spark, train_csv, test_csv, style)
    )
    return _write(_apply_column_case(features, [test_csv, train_csv], style), output)


def run_history_job(
    spark: SparkSession,
    applications_csv: str,
    bureau_csv: str,
    balance_csv: str,
    output: str,
    style: CsvOptions = CsvOptions(),
) -> JobOutput:
    """Write the history features of the applicants in ``applications_csv`` as CSV.

    If ``applications_csv`` is a folder, it must be a committed Spark output. Each of the three
    inputs may also be a single large file, which is then split across tasks.
    """
    if folders.is_folder(spark, applications_csv) and not folders.is_committed(
        spark, applications_csv
    ):
        raise ValueError(f"{applications_csv} is not completely written")
    balance_bytes = sum(
        entry.size for entry in folders.list_entries(spark, balance_csv)
    )
    spark = sized_session(spark, balance_bytes // _REPORT_BYTES)
    # Only the final join needs the applicants, so their record boundary scan can run concurrently.
    applicants, borrowers = run_concurrently(
        spark,
        partial(scan_applicants, spark, applications_csv, style),
        partial(_scan_borrower_features, spark, bureau_csv, balance_csv, style),
    )
    features = assemble_features(applicants, [borrowers], APPLICANT)
    return _write(_apply_column_case(features, [applications_csv], style), output)


def scan_applicants(
    spark: SparkSession, path: str, style: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read the applicant ids from an application file or a Spark output folder.

    Files are split at record boundaries, unless there are enough to balance the load across cores.
    """
    sizes = [entry.size for entry in folders.list_entries(spark, path)]
    bytes_per_core = sum(sizes) / spark.sparkContext.defaultParallelism
    options = {
        "multiline": style.multiline,
        "split": len(sizes) < 2 or max(sizes) > 2 * bytes_per_core,
    }
    key_schema = select_schema_fields("application_test", APPLICANT)
    return scan_csv_columns(spark, path, key_schema, missing=style.missing, **options)


def build_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    resume: bool = False,
    style: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Run both jobs on the four ``{table}.csv`` inputs, then read back and summarise the outputs.

    All inputs are validated before anything is written. With ``resume``, the first job is skipped
    if its output is complete and was built from the same input files with the same CSV options.
    """
    train_csv, test_csv, bureau_csv, balance_csv = (
        f"{input_dir}/{table}.csv" for table in INPUT_TABLES
    )
    missing = [
        path
        for path in (train_csv, test_csv, bureau_csv, balance_csv)
        if not folders.exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"no CSV input at {', '.join(missing)}")
    _scan_loans(spark, bureau_csv, style)
    _scan_balances(spark, balance_csv, style)

    application_dir = f"{output_dir}/{APPLICATION_OUTPUT}"
    history_dir = f"{output_dir}/{HISTORY_OUTPUT}"
    if resume and folders.exists(
        spark,
        _completion_marker_path(spark, application_dir, [train_csv, test_csv], style),
    ):
        _log.info("%s is complete, starting at the second job", application_dir)
    else:
        run_application_job(spark, train_csv, test_csv, application_dir, style)
        folders.touch(
            spark,
            _completion_marker_path(
                spark, application_dir, [train_csv, test_csv], style
            ),
        )
    run_history_job(spark, application_dir, bureau_csv, balance_csv, history_dir, style)
    return _describe_output(spark, application_dir, style.multiline).union(
        _describe_output(spark, history_dir, multiline=False)
    )


def feature_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications and two ratios to CSV, then read selected columns back by name.

    The round trip preserves free text, nulls, infinities and full double precision.
    """
    applications = drop_columns(read_applications(spark, data_dir), [TARGET])
    ratios = row_features("income_per_non_child", "phone_to_employ_ratio")
    # Treat sentinel values as null when computing the ratios, but keep them in the exported columns.
    features = (
        sentinel_to_null(
            applications.withColumn("submitted", struct("*")), NULL_SENTINELS
        )
        .withColumns(ratios)
        .select("submitted.*", *ratios)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/application_ratios"
    write_csv(features, path)
    columns = [
        APPLICANT,
        TYPE,
        EMPLOYER,
        OCCUPATION,
        "ext_source_1",
        "officer_note",
        *ratios,
    ]
    return scan_csv_columns(spark, path, features.select(*columns).schema, split=False)


def _scan_applications(
    spark: SparkSession, train_csv: str, test_csv: str, style: CsvOptions
) -> DataFrame:
    required_columns = [APPLICANT, *COHORT_KEYS, *NUMERIC_COLUMNS]
    schema = SCHEMAS["application_train"]
    scan = partial(
        scan_csv, spark, schema=schema, missing=style.missing, multiline=style.multiline
    )
    train, test = run_concurrently(
        spark,
        partial(scan, train_csv, required=[*required_columns, TARGET]),
        partial(scan, test_csv, required=required_columns),
    )
    applications = drop_columns(union_applications(train, test), [TARGET])
    # The job reads its input twice, so checkpoint to parse multiline records only once.
    return checkpoint(applications) if style.multiline else applications


def _scan_borrower_features(
    spark: SparkSession, bureau_csv: str, balance_csv: str, style: CsvOptions
) -> DataFrame:
    """Compute the history features for every applicant with at least one loan."""
    loans, balances = run_concurrently(
        spark,
        partial(_scan_loans, spark, bureau_csv, style),
        partial(_scan_balances, spark, balance_csv, style),
    )
    # The loans are checked for hot keys before the join, so checkpoint to parse them only once.
    applicant_loans = checkpoint(loans.filter(col(APPLICANT).isNotNull()))
    return borrower_features(applicant_loans, balances)


def _scan_loans(spark: SparkSession, path: str, style: CsvOptions) -> DataFrame:
    """Read the loans without multiline parsing, as they contain no free text."""
    schema = select_schema_fields("bureau", LOAN, APPLICANT)
    return scan_csv_columns(spark, path, schema, missing=style.missing, multiline=False)


def _scan_balances(spark: SparkSession, path: str, style: CsvOptions) -> DataFrame:
    """Read the balances without multiline parsing, as they contain no free text."""
    schema = SCHEMAS["bureau_balance"]
    return scan_csv_columns(spark, path, schema, missing=style.missing, multiline=False)


def _apply_column_case(
    features: DataFrame, inputs: Sequence[str], style: CsvOptions
) -> DataFrame:
    """Restore the input headers' case in the column names if ``style.keep_case`` is set."""
    if not style.keep_case:
        return features
    headers = (read_header(features.sparkSession, path) for path in inputs)
    cased_names = {name.lower(): name for header in headers for name in header}
    column_pattern = re.compile("|".join([*COHORT_KEYS, *NUMERIC_COLUMNS]))
    for name in features.columns:
        if name.startswith(COHORT_KEYS) and name not in cased_names:
            cased_names[name] = column_pattern.sub(
                lambda match: cased_names[match[0]], name
            )
    return features.toDF(*(cased_names.get(name, name) for name in features.columns))


def _write(features: DataFrame, path: str) -> JobOutput:
    observation = Observation()
    write_csv(features.observe(observation, count("*").alias("rows")), path)
    output = JobOutput(path, features.schema, observation.get["rows"])
    _log.info("wrote %d rows and %d columns to %s", output.rows, output.columns, path)
    return output


def _completion_marker_path(
    spark: SparkSession, output: str, inputs: Sequence[str], style: CsvOptions
) -> str:
    """Return a marker path that fingerprints the current input files, output files and options."""
    return f"{output}/_SEALED-{folders.compute_fingerprint(spark, [*inputs, output], style)}"


def _describe_output(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    raw_rows = scan_csv_text(spark, path, multiline=multiline, split=False)
    numeric_columns = [name for name in raw_rows.columns if name not in TEXT_COLUMNS]
    numeric_values = expr(f"array({', '.join(map(quoted, numeric_columns))})")
    per_row_counts = raw_rows.select(
        APPLICANT,
        size(F.filter(array("*"), isnull)).alias("nulls"),
        size(F.filter(numeric_values, lambda x: x.isin("Infinity", "-Infinity"))).alias(
            "infinite"
        ),
    )
    return per_row_counts.agg(
        lit(posixpath.basename(path)).alias("output_name"),
        count("*").alias("row_count"),
        count_distinct(APPLICANT).alias("applicant_count"),
        lit(len(raw_rows.columns)).alias("column_count"),
        coalesce(F.sum("nulls"), lit(0)).alias("null_cells"),
        coalesce(F.sum("infinite"), lit(0)).alias("infinite_cells"),
    )
