-- Round-one priority of every account: hex MD5 of '42:1:' and the id in decimal.
SELECT id, md5('42:1:' || CAST(id AS VARCHAR)) AS priority
FROM (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
