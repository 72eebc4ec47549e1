"""DuckDB SQL for the persisted history tables."""

from riskloom.plans.inputs_sql import HISTORY

NEWEST_FIRST = "PARTITION BY sk_id_curr ORDER BY months_balance DESC NULLS LAST, sk_id_bureau, level"

PREPARED_HISTORY_TABLE = f"""
WITH {HISTORY}
SELECT sk_id_curr, sk_id_bureau, months_balance, status,
       level AS bureau_balance_dpd_level, unknown AS bureau_balance_status_unknown
FROM history"""

HISTORY_RECENCY_INDEX = f"""
WITH {HISTORY}
SELECT sk_id_curr, row_number() OVER ({NEWEST_FIRST}) - 1 AS recency_index,
       sk_id_bureau, months_balance, level
FROM history"""
