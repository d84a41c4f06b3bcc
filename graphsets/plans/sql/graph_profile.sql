-- One-row profile of the raw follower graph.
WITH d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM follow_edges UNION ALL SELECT dst FROM follow_edges) GROUP BY id),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
o AS (SELECT DISTINCT src, dst FROM follow_edges)
SELECT CAST((SELECT count(*) FROM follow_edges) AS BIGINT) AS edge_rows,
       CAST((SELECT count(*) FROM o) AS BIGINT) AS distinct_pairs,
       CAST((SELECT count(*) FROM follow_edges WHERE src = dst) AS BIGINT) AS self_loop_rows,
       CAST((SELECT count(*) FROM d) AS BIGINT) AS vertices,
       CAST((SELECT count(*) FROM u) AS BIGINT) AS undirected_edges,
       CAST((SELECT count(*) FROM u WHERE EXISTS (SELECT 1 FROM o WHERE o.src = u.a AND o.dst = u.b)
                                    AND EXISTS (SELECT 1 FROM o WHERE o.src = u.b AND o.dst = u.a)) AS BIGINT) AS reciprocal_pairs,
       CAST(coalesce((SELECT max(degree) FROM d), 0) AS BIGINT) AS max_degree
