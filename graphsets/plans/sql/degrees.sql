-- Row ends per account: every row adds 1 to src and 1 to dst.
SELECT id, CAST(count(*) AS BIGINT) AS degree
FROM (SELECT src AS id FROM follow_edges UNION ALL SELECT dst FROM follow_edges)
GROUP BY id
