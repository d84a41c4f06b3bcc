-- Accounts adjacent to a round-one winner, each once, with state -1.
WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
c AS (SELECT a, b, md5('42:1:' || CAST(a AS VARCHAR)) AS pa, md5('42:1:' || CAST(b AS VARCHAR)) AS pb FROM p),
w AS (SELECT CASE WHEN pa > pb OR (pa = pb AND a > b) THEN a ELSE b END AS win,
             CASE WHEN pa > pb OR (pa = pb AND a > b) THEN b ELSE a END AS lose FROM c),
winners AS (SELECT id FROM v WHERE id NOT IN (SELECT lose FROM w))
SELECT DISTINCT lose AS id, CAST(-1 AS INTEGER) AS state FROM w WHERE win IN (SELECT id FROM winners)
