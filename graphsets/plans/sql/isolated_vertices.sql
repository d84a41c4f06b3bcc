-- Distinct labelled rows whose account is on no follow row.
SELECT DISTINCT run_id, id, state FROM claimed_labels
WHERE id NOT IN (SELECT src FROM follow_edges UNION SELECT dst FROM follow_edges)
