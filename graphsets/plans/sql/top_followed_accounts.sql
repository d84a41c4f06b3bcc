-- The hundred accounts with the most distinct followers, ties to the smaller id.
WITH f AS (SELECT dst AS id, count(DISTINCT src) AS followers FROM follow_edges WHERE src <> dst GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY followers DESC, id) AS INTEGER) AS rank, id, CAST(followers AS BIGINT) AS followers
FROM f ORDER BY followers DESC, id LIMIT 100
