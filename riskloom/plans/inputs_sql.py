"""CTEs and SQL expressions shared by the jobs' DuckDB queries."""

from riskloom.sources.schemas import APPLICATION_FIELDS, NUMERIC_COLUMNS

_DOUBLE_COLUMNS = [
    name for name, dtype in APPLICATION_FIELDS.items() if dtype.typeName() == "double"
]
_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _DOUBLE_COLUMNS
)

SENTINELS_TO_NULL = """* REPLACE (nullif(code_gender, 'XNA') AS code_gender,
    nullif(days_last_phone_change, 0) AS days_last_phone_change)"""

APPLICATIONS = f"""
submitted AS (
    SELECT * REPLACE ({_NAN_TO_NULL})
    FROM (SELECT *, 1 AS type FROM application_train
          UNION ALL BY NAME SELECT *, 0 AS type FROM application_test)),
applications AS (SELECT {SENTINELS_TO_NULL} FROM submitted)"""

SUBMISSIONS = f"""
submissions AS (SELECT DISTINCT * REPLACE ({_NAN_TO_NULL}) FROM application_updates),
latest_submissions AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY submitted_at DESC, update_id DESC) = 1)"""

LEVEL_OF_STATUS = (
    "CASE WHEN status IN ('X', 'C') THEN 0 ELSE TRY_CAST(status AS INTEGER) END"
)

BALANCES = """
balances AS (
    SELECT sk_id_bureau, coalesce(months_balance, 0) AS months_balance,
           coalesce(status, '0') AS status
    FROM bureau_balance)"""

REPORTS = f"""
all_reports AS (
    SELECT DISTINCT * REPLACE (coalesce(months_balance, 0) AS months_balance,
                               coalesce(status, '0') AS status)
    FROM balance_updates),
reports AS (
    SELECT *, {LEVEL_OF_STATUS} AS level FROM all_reports
    WHERE status IN ('X', 'C', '0', '1', '2', '3', '4', '5'))"""


def history_cte(balances_table: str) -> str:
    """Build the ``history`` CTE by left-joining bureau records to ``balances_table``."""
    return f"""
history AS (
    SELECT sk_id_curr, sk_id_bureau, credit_active, months_balance, status,
           {LEVEL_OF_STATUS} AS level, CASE WHEN status = 'X' THEN 1 ELSE 0 END AS unknown
    FROM bureau LEFT JOIN {balances_table} USING (sk_id_bureau))"""


HISTORY = f"{BALANCES}, {history_cte('balances')}"

LEVEL_MEANS = """
level_means AS (
    SELECT sk_id_curr, sum(level)::DOUBLE / count(*) AS level_mean
    FROM history WHERE months_balance >= -12 GROUP BY sk_id_curr)"""


def quotient(numerator: str, denominator: str) -> str:
    """Build a division expression where x/0 is signed infinity and 0/0 is null."""
    return f"""CASE WHEN {denominator} <> 0 THEN ({numerator})::DOUBLE / ({denominator}) + 0
        WHEN {denominator} = 0 AND {numerator} <> 0 THEN sign({numerator}) * 'Infinity'::DOUBLE END"""


def unpivot_subquery(table: str, id_cols: str, columns=NUMERIC_COLUMNS) -> str:
    """Build a subquery that unpivots ``columns`` to ``id_cols``, ``column_name`` and ``value``."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS column_name, {name}::DOUBLE + 0 AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def series_statistics(
    table: str, keys: str, value_col: str, condition: str = "true"
) -> str:
    """Build a subquery with the ten statistics of ``value_col`` per group.

    Deviations are scaled by the count, so integers stay integers and symmetric series cancel exactly.
    """
    return f"""(
    SELECT {keys}, coalesce(sum(x), 0) AS "sum", avg(x) AS "mean", max(x) AS "max",
           min(x) AS "min", count(x) AS "count", quantile_cont(x::DOUBLE, 0.5) AS "median",
           CASE WHEN count(x) > 1 THEN sqrt(sum(d * d) / (count(x) - 1)) / count(x) END AS "std",
           CASE WHEN bool_or(gap) THEN NULL WHEN min(x) = max(x) THEN 0
                ELSE sqrt(count(x)) * sum(d * d * d) / pow(sum(d * d), 1.5) END AS "skew",
           CASE WHEN bool_or(gap) THEN NULL WHEN min(x) = max(x) THEN -3
                ELSE (count(x) * sum(d * d * d * d) - 3 * sum(d * d) * sum(d * d))
                     / pow(sum(d * d), 2) END AS "kurt",
           CASE WHEN NOT bool_or(gap)
                THEN quantile_cont(x::DOUBLE, 0.75) - quantile_cont(x::DOUBLE, 0.25) END AS "iqr"
    FROM (SELECT *, x * count(x) OVER w - sum(x) OVER w AS d
          FROM (SELECT {keys}, CASE WHEN {condition} THEN {value_col} END AS x,
                       coalesce({condition}, false) AND {value_col} IS NULL AS gap FROM {table})
          WINDOW w AS (PARTITION BY {keys}))
    GROUP BY {keys})"""
