-- Distinct other accounts next to each account that are members of run r20261109a.
WITH mem AS (SELECT id FROM claimed_labels WHERE run_id = 'r20261109a' GROUP BY id
             HAVING count(*) = count(*) FILTER (WHERE state = 1)),
nb AS (SELECT DISTINCT src AS id, dst AS nbr FROM follow_edges WHERE src <> dst
       UNION SELECT dst, src FROM follow_edges WHERE src <> dst),
cnt AS (SELECT id, count(*) AS n FROM nb WHERE nbr IN (SELECT id FROM mem) GROUP BY id),
v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
SELECT v.id, coalesce(cnt.n, 0) > 0 AS has_member_neighbor, CAST(coalesce(cnt.n, 0) AS BIGINT) AS member_neighbors
FROM v LEFT JOIN cnt USING (id)
