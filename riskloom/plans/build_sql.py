"""DuckDB SQL query for the expected result of the CSV round trip."""

from riskloom.plans.applications_sql import row_columns
from riskloom.plans.inputs_sql import APPLICATIONS

FEATURE_CSV_ROUND_TRIP = f"""
WITH {APPLICATIONS}
SELECT sk_id_curr, type, organization_type, occupation_type, ext_source_1, officer_note,
       {row_columns("income_per_non_child", "phone_to_employ_ratio")}
FROM applications"""
