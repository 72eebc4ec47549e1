"""Monthly loan status codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, get, lit, raise_error, when

from riskloom.functions.columns import ColumnOrName, as_column

UNKNOWN = "X"
CLOSED = "C"
# Valid codes in ascending severity: unknown, closed, on time, then five days-past-due levels.
STATUS_CODES = (UNKNOWN, CLOSED, "0", "1", "2", "3", "4", "5")
LEVELS = range(6)


def decode_status(
    column: ColumnOrName, zero_codes: Sequence[str] = (UNKNOWN, CLOSED)
) -> Column:
    """Return the days-past-due level: 0 for ``zero_codes``, otherwise the status cast to int.

    Nulls are preserved. An unparseable status fails the job with an error that includes the value.
    """
    status = as_column(column)
    return when(status.isin(*zero_codes), 0).when(
        status.isNotNull(),
        coalesce(status.try_cast("int"), _raise_invalid_status(status)),
    )


def status_severity(column: ColumnOrName) -> Column:
    """Return the index of a status in ``STATUS_CODES``. An invalid status fails the job."""
    status = as_column(column)
    severity = when(status.isNull(), None)
    for index, code in enumerate(STATUS_CODES):
        severity = severity.when(status == code, index)
    return severity.otherwise(_raise_invalid_status(status))


def severity_to_status(severity: ColumnOrName) -> Column:
    """Return the status at index ``severity`` in ``STATUS_CODES``."""
    return get(lit(list(STATUS_CODES)), as_column(severity))


def _raise_invalid_status(status: Column) -> Column:
    return raise_error(format_string("invalid status '%s'", status))
