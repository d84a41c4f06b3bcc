-- The rows of run r20261109a, as written and read back.
SELECT DISTINCT id, state FROM claimed_labels WHERE run_id = 'r20261109a'
