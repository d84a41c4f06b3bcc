-- Member pairs of run r20261109a joined by a follow row, with their earliest arrival.
WITH mem AS (SELECT id FROM claimed_labels WHERE run_id = 'r20261109a' GROUP BY id
             HAVING count(*) = count(*) FILTER (WHERE state = 1))
SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
       CASE WHEN src = dst THEN 'self_loop' ELSE 'adjacent' END AS kind, min(ingested_at) AS first_ingested_at
FROM follow_edges WHERE src IN (SELECT id FROM mem) AND dst IN (SELECT id FROM mem)
GROUP BY 1, 2, 3
