-- The simple undirected edge set with the number of rows joining each pair.
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, CAST(count(*) AS BIGINT) AS rows
FROM follow_edges WHERE src <> dst GROUP BY 1, 2
