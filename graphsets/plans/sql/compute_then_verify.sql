-- A lossless round trip of the seeded set verifies strictly with every count zero.
SELECT CAST(count(*) AS BIGINT) AS vertices, CAST(count(*) AS BIGINT) AS labelled, true AS is_mis, 'ok' AS reason,
       CAST(0 AS BIGINT) AS n_adjacent, CAST(0 AS BIGINT) AS n_uncovered, CAST(0 AS BIGINT) AS n_isolated, CAST(0 AS BIGINT) AS n_unlabelled
FROM (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
