-- Per run, accounts stated -1 (all rows agreeing) with no member neighbour other than themselves.
WITH st AS (SELECT run_id, id, CASE WHEN count(*) = count(state) AND min(state) = max(state) THEN min(state) END AS state
            FROM claimed_labels GROUP BY run_id, id),
mem AS (SELECT run_id, id FROM st WHERE state = 1),
nb AS (SELECT src AS id, dst AS nbr FROM follow_edges WHERE src <> dst UNION SELECT dst, src FROM follow_edges WHERE src <> dst),
covered AS (SELECT DISTINCT mem.run_id, nb.id FROM nb JOIN mem ON mem.id = nb.nbr),
ends AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
SELECT st.run_id, st.id, CASE WHEN st.id IN (SELECT id FROM ends) THEN 'uncovered' ELSE 'isolated' END AS kind
FROM st WHERE st.state = -1
  AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.run_id = st.run_id AND c.id = st.id)
