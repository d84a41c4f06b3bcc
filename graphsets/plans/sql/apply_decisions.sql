-- Run r20261102a's states merged into the undecided vertices of run r20261201x over the follower graph.
WITH base_st AS (
  SELECT id, min(coalesce(state, 0)) AS lo, max(coalesce(state, 0)) AS hi
  FROM claimed_labels WHERE run_id = 'r20261201x' GROUP BY id),
ids AS (SELECT id FROM base_st UNION SELECT src FROM follow_edges UNION SELECT dst FROM follow_edges),
base AS (SELECT ids.id, CASE WHEN b.lo IS NULL OR b.lo <> b.hi THEN 0 ELSE b.lo END AS state
         FROM ids LEFT JOIN base_st b USING (id)),
prop AS (SELECT id, min(coalesce(state, 0)) AS state FROM claimed_labels WHERE run_id = 'r20261102a'
         GROUP BY id HAVING min(coalesce(state, 0)) = max(coalesce(state, 0)))
SELECT base.id,
       CAST(CASE WHEN base.state = 0 AND prop.state IS NOT NULL THEN prop.state ELSE base.state END AS INTEGER) AS state,
       (CASE WHEN base.state = 0 AND prop.state IS NOT NULL THEN prop.state ELSE base.state END) <> base.state AS changed
FROM base LEFT JOIN prop USING (id)
