-- One verdict per labelling run against the follower graph, default checks.
WITH runs AS (SELECT DISTINCT run_id FROM claimed_labels),
st AS (SELECT run_id, id, min(coalesce(state, 0)) <> max(coalesce(state, 0)) AS conflict,
              CASE WHEN min(coalesce(state, 0)) = max(coalesce(state, 0)) THEN min(coalesce(state, 0)) ELSE 0 END AS state
       FROM claimed_labels GROUP BY run_id, id),
ends AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
loops AS (SELECT DISTINCT src AS id FROM follow_edges WHERE src = dst),
mem AS (SELECT run_id, id FROM st WHERE state = 1),
nb AS (SELECT a AS id, b AS nbr FROM p UNION ALL SELECT b, a FROM p),
covered AS (SELECT DISTINCT mem.run_id, nb.id FROM nb JOIN mem ON mem.id = nb.nbr),
half AS MATERIALIZED (SELECT m1.run_id, p.a, p.b FROM p JOIN mem m1 ON m1.id = p.a),
adj AS MATERIALIZED (SELECT half.run_id, count(*) AS n FROM half JOIN mem m2 ON m2.run_id = half.run_id AND m2.id = half.b GROUP BY 1),
counts AS (
  SELECT r.run_id,
    coalesce((SELECT n FROM adj WHERE adj.run_id = r.run_id), 0) AS n_adjacent,
    (SELECT count(*) FROM mem WHERE mem.run_id = r.run_id AND mem.id IN (SELECT id FROM loops)) AS n_self_loop,
    (SELECT count(*) FROM st WHERE st.run_id = r.run_id AND st.state = -1 AND st.id IN (SELECT id FROM ends)
       AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.run_id = st.run_id AND c.id = st.id)) AS n_uncovered,
    (SELECT count(*) FROM st WHERE st.run_id = r.run_id AND st.state = -1 AND st.id NOT IN (SELECT id FROM ends)) AS n_isolated,
    (SELECT count(*) FROM st WHERE st.run_id = r.run_id AND st.state NOT IN (1, -1))
      + (SELECT count(*) FROM ends) - (SELECT count(*) FROM st WHERE st.run_id = r.run_id AND st.id IN (SELECT id FROM ends)) AS n_unlabelled,
    (SELECT count(*) FROM st WHERE st.run_id = r.run_id AND st.conflict) AS n_conflict
  FROM runs r)
SELECT run_id,
       n_adjacent + n_self_loop + n_uncovered + n_isolated = 0 AS is_mis,
       CASE WHEN n_adjacent + n_self_loop > 0 THEN 'independence'
            WHEN n_uncovered + n_isolated > 0 THEN 'maximality' ELSE 'ok' END AS reason,
       CAST(n_adjacent AS BIGINT) AS n_adjacent, CAST(n_self_loop AS BIGINT) AS n_self_loop,
       CAST(n_uncovered AS BIGINT) AS n_uncovered, CAST(n_isolated AS BIGINT) AS n_isolated,
       CAST(n_unlabelled AS BIGINT) AS n_unlabelled, CAST(n_conflict AS BIGINT) AS n_conflict
FROM counts
