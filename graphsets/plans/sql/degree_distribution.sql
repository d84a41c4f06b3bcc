-- How many accounts have each degree.
SELECT degree, CAST(count(*) AS BIGINT) AS vertices
FROM (SELECT id, CAST(count(*) AS BIGINT) AS degree
      FROM (SELECT src AS id FROM follow_edges UNION ALL SELECT dst FROM follow_edges) GROUP BY id)
GROUP BY degree
