"""DuckDB SQL for connected borrower groups, computed by transitive closure."""

from riskloom.plans.inputs_sql import BALANCES, LEVEL_OF_STATUS

CONNECTED_BORROWER_GROUPS = f"""
WITH RECURSIVE {BALANCES},
owners AS (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM bureau),
links AS (
    SELECT DISTINCT a.sk_id_curr AS here, b.sk_id_curr AS there
    FROM owners a JOIN owners b USING (sk_id_bureau)),
reached AS (
    SELECT * FROM links
    UNION SELECT r.here, l.there FROM reached r JOIN links l ON r.there = l.here),
members AS (SELECT here AS sk_id_curr, min(there) AS group_id FROM reached GROUP BY here),
loans AS (
    SELECT group_id, sk_id_bureau,
           max(amt_credit_sum_debt) FILTER (NOT isnan(amt_credit_sum_debt)) AS debt
    FROM bureau JOIN members USING (sk_id_curr) GROUP BY ALL),
totals AS (
    SELECT group_id, count(*) AS group_loans, coalesce(sum(debt), 0) AS group_debt
    FROM loans GROUP BY group_id),
exposure AS (
    SELECT sk_id_curr, max({LEVEL_OF_STATUS}) AS indirect_worst_level
    FROM members JOIN loans USING (group_id) ANTI JOIN owners USING (sk_id_curr, sk_id_bureau)
    JOIN balances USING (sk_id_bureau)
    WHERE months_balance >= -12 GROUP BY sk_id_curr)
SELECT sk_id_curr, group_id, count(*) OVER (PARTITION BY group_id) AS group_members,
       group_loans, group_debt, indirect_worst_level
FROM members JOIN totals USING (group_id) LEFT JOIN exposure USING (sk_id_curr)"""
