-- Each run's vertex table: labelled ids plus every follow-row endpoint; null counts as 0, conflicts get 0.
WITH runs AS (SELECT DISTINCT run_id FROM claimed_labels),
st AS (
  SELECT run_id, id, min(coalesce(state, 0)) AS lo, max(coalesce(state, 0)) AS hi
  FROM claimed_labels GROUP BY run_id, id),
ends AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
ids AS (SELECT run_id, id FROM st UNION SELECT runs.run_id, ends.id FROM runs, ends)
SELECT ids.run_id, ids.id,
       CAST(CASE WHEN st.lo IS NULL OR st.lo <> st.hi THEN 0 ELSE st.lo END AS INTEGER) AS state,
       coalesce(st.lo <> st.hi, false) AS conflict
FROM ids LEFT JOIN st USING (run_id, id)
