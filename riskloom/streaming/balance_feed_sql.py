"""DuckDB SQL reference query for the final output of the balance streaming job."""

from riskloom.plans.history_features_sql import DEFAULT_SPECS, period_statistics
from riskloom.plans.inputs_sql import HISTORY

LIVE_LOOKBACK_FEATURES = f"""
WITH {HISTORY}
SELECT * FROM {period_statistics([6, 12], DEFAULT_SPECS)}
WHERE sk_id_curr IN (SELECT sk_id_curr FROM history WHERE months_balance >= -12)"""
