-- Accounts a run labels more than one way; null counts as a value of its own.
SELECT run_id, id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))) AS INTEGER[]) AS states,
       bool_or(state IS NULL) AS has_null
FROM claimed_labels GROUP BY run_id, id
HAVING count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) >= 2
