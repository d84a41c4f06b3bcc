-- Distinct rows of every run that never gives an id two different states (null counting as a value).
WITH d AS (SELECT DISTINCT run_id, id, state FROM claimed_labels),
bad AS (SELECT DISTINCT run_id FROM d GROUP BY run_id, id HAVING count(*) > 1)
SELECT run_id, id, state FROM d WHERE run_id NOT IN (SELECT run_id FROM bad)
