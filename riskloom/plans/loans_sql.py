"""DuckDB SQL queries for the loan-level analyses."""

from riskloom.plans.inputs_sql import BALANCES, LEVEL_OF_STATUS

_LOAN_MONTHS = f"""{BALANCES},
loan_months AS (
    SELECT sk_id_bureau, months_balance AS m, max({LEVEL_OF_STATUS}) AS level,
           arg_max(status, instr('XC012345', status)) AS status
    FROM balances GROUP BY sk_id_bureau, months_balance)"""

_ROLL_RATES = """
roll_rates AS (
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS roll_rate
    FROM loan_months a JOIN loan_months b ON a.sk_id_bureau = b.sk_id_bureau AND a.m + 1 = b.m
    GROUP BY a.status, b.status)"""

STATUS_BANDS = """
SELECT *, CASE WHEN status IS NULL THEN 'missing' WHEN status = 'C' THEN 'closed'
               WHEN status = 'X' THEN 'unknown' WHEN status = '0' THEN 'current'
               WHEN status IN ('1', '2') THEN 'late' WHEN status IN ('3', '4', '5') THEN 'severe'
               ELSE 'invalid' END AS status_band
FROM bureau_balance"""

DELINQUENCY_SPELLS = f"""
WITH {_LOAN_MONTHS},
late AS (SELECT * FROM loan_months WHERE level > 0),
starts AS (
    SELECT * FROM late a ANTI JOIN late b ON a.sk_id_bureau = b.sk_id_bureau AND b.m = a.m - 1),
spells AS (
    SELECT late.sk_id_bureau, starts.m AS first_month, max(late.m) AS last_month,
           count(*)::INTEGER AS spell_months, max(late.level) AS peak_level
    FROM late ASOF JOIN starts ON late.sk_id_bureau = starts.sk_id_bureau AND late.m >= starts.m
    GROUP BY ALL)
SELECT s.*, CASE WHEN min(m) IS NULL THEN 'ongoing' WHEN min(m - last_month) = 1 THEN 'ended'
                 ELSE 'gap' END AS outcome
FROM spells s LEFT JOIN loan_months l ON s.sk_id_bureau = l.sk_id_bureau AND m > last_month
GROUP BY ALL"""

STATUS_ROLL_RATES = f"WITH {_LOAN_MONTHS}, {_ROLL_RATES} SELECT * FROM roll_rates"

WORST_LEVEL_PROBABILITY = f"""
WITH RECURSIVE {_LOAN_MONTHS}, {_ROLL_RATES},
first_arrivals(status, moves, chance) AS (
    SELECT '5', 0, 1::DOUBLE
    UNION ALL
    SELECT from_status, moves + 1, sum(roll_rate * chance)
    FROM first_arrivals JOIN roll_rates ON to_status = status
    WHERE moves < 12 AND from_status NOT IN ('5', 'C') GROUP BY ALL),
latest AS (SELECT sk_id_bureau, arg_max(status, m) AS latest_status FROM loan_months GROUP BY ALL)
SELECT sk_id_bureau, latest_status, coalesce(sum(chance) FILTER (moves <= 6), 0) AS probability_6,
       coalesce(sum(chance), 0) AS probability_12
FROM latest LEFT JOIN first_arrivals ON status = latest_status GROUP BY ALL"""

VINTAGE_DELINQUENCY_CURVES = f"""
WITH {_LOAN_MONTHS},
observed AS (
    SELECT floor(min(m) / 12)::INTEGER AS vintage, min(m) FILTER (level > 0) - min(m) AS first_late,
           unnest(range(max(m) - min(m) + 1))::INTEGER AS months_on_book
    FROM loan_months GROUP BY sk_id_bureau)
SELECT vintage, months_on_book, count(*) AS loans,
       count(*) FILTER (first_late <= months_on_book) AS late_loans,
       late_loans / loans AS late_share
FROM observed GROUP BY vintage, months_on_book"""
