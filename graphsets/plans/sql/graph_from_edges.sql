-- Every distinct account on a follow row, undecided.
SELECT id, CAST(0 AS INTEGER) AS state
FROM (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
