-- Per run, follow edges whose ends are both members (state 1 on every row of the id), self-loops included.
WITH mem AS (SELECT run_id, id FROM claimed_labels GROUP BY run_id, id
             HAVING count(*) = count(*) FILTER (WHERE state = 1)),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
loops AS (SELECT DISTINCT src AS id FROM follow_edges WHERE src = dst),
half AS MATERIALIZED (SELECT m1.run_id, p.a, p.b FROM p JOIN mem m1 ON m1.id = p.a)
SELECT half.run_id, half.a AS src, half.b AS dst, 'adjacent' AS kind
FROM half JOIN mem m2 ON m2.run_id = half.run_id AND m2.id = half.b
UNION ALL
SELECT run_id, id, id, 'self_loop' FROM mem WHERE id IN (SELECT id FROM loops)
