-- Ordered pairs stored more than once: copies, distinct rows and exact repeats.
WITH r AS (SELECT src, dst, followed_at, ingested_at, count(*) AS n FROM follow_edges GROUP BY ALL)
SELECT src, dst, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM r GROUP BY src, dst HAVING sum(n) >= 2
