"""DuckDB SQL query for the training table."""

from riskloom.plans.applications_sql import APPLICATION_FEATURES
from riskloom.plans.history_features_sql import HISTORY_FEATURES

TRAINING_TABLE = f"""
SELECT * EXCLUDE (type, name_contract_type, code_gender, name_education_type, organization_type,
                  occupation_type, officer_note)
FROM (SELECT sk_id_curr, target FROM application_train
      UNION ALL SELECT sk_id_curr, NULL FROM application_test)
JOIN ({APPLICATION_FEATURES}) USING (sk_id_curr) JOIN ({HISTORY_FEATURES}) USING (sk_id_curr)"""
