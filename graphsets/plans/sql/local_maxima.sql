-- Accounts whose round-one priority beats every neighbour's (the larger id wins ties).
WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
c AS (SELECT a, b, md5('42:1:' || CAST(a AS VARCHAR)) AS pa, md5('42:1:' || CAST(b AS VARCHAR)) AS pb FROM p),
losers AS (SELECT CASE WHEN pa > pb OR (pa = pb AND a > b) THEN b ELSE a END AS id FROM c)
SELECT id FROM v WHERE id NOT IN (SELECT id FROM losers)
