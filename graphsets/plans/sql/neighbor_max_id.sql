-- Largest id sharing a row with each account, either direction; a self-loop counts the account itself.
SELECT id, max(nbr) AS max_neighbor
FROM (SELECT src AS id, dst AS nbr FROM follow_edges UNION ALL SELECT dst, src FROM follow_edges)
GROUP BY id
