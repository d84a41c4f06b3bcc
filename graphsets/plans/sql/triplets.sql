-- Every follow row with the states run r20261109a gives its endpoints (0 when unlabelled).
-- An id whose rows disagree (null counting as 0) is undecided, 0.
WITH st AS (SELECT id, CASE WHEN min(coalesce(state, 0)) = max(coalesce(state, 0)) THEN min(coalesce(state, 0)) ELSE 0 END AS state
            FROM claimed_labels WHERE run_id = 'r20261109a' GROUP BY id)
SELECT e.src, e.dst, CAST(coalesce(s.state, 0) AS INTEGER) AS src_state, CAST(coalesce(d.state, 0) AS INTEGER) AS dst_state
FROM follow_edges e LEFT JOIN st s ON s.id = e.src LEFT JOIN st d ON d.id = e.dst
