-- Accounts following themselves, with their loop rows and other rows.
WITH loops AS (SELECT src AS id, count(*) AS loop_rows FROM follow_edges WHERE src = dst GROUP BY src),
other AS (SELECT id, count(*) AS n FROM (SELECT src AS id FROM follow_edges WHERE src <> dst
                                         UNION ALL SELECT dst FROM follow_edges WHERE src <> dst) GROUP BY id)
SELECT loops.id, CAST(loop_rows AS BIGINT) AS loop_rows, CAST(coalesce(other.n, 0) AS BIGINT) AS other_rows
FROM loops LEFT JOIN other USING (id)
