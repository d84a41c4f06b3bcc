-- Per run: rows, repeats, ids, states claimed, endpoints left out and labels off the graph.
WITH ends AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges),
d AS (SELECT DISTINCT run_id, id, state FROM claimed_labels),
ids AS (SELECT DISTINCT run_id, id FROM claimed_labels)
SELECT r.run_id,
  CAST((SELECT count(*) FROM claimed_labels c WHERE c.run_id = r.run_id) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM claimed_labels c WHERE c.run_id = r.run_id) - (SELECT count(*) FROM d WHERE d.run_id = r.run_id) AS BIGINT) AS duplicate_rows,
  CAST((SELECT count(*) FROM ids WHERE ids.run_id = r.run_id) AS BIGINT) AS labelled_ids,
  CAST((SELECT count(*) FROM d WHERE d.run_id = r.run_id AND state = 1) AS BIGINT) AS members,
  CAST((SELECT count(*) FROM d WHERE d.run_id = r.run_id AND state = -1) AS BIGINT) AS non_members,
  CAST((SELECT count(*) FROM d WHERE d.run_id = r.run_id AND state NOT IN (1, -1)) AS BIGINT) AS other_states,
  CAST((SELECT count(*) FROM d WHERE d.run_id = r.run_id AND state IS NULL) AS BIGINT) AS null_states,
  CAST((SELECT count(*) FROM ends WHERE id NOT IN (SELECT id FROM ids WHERE ids.run_id = r.run_id)) AS BIGINT) AS missing_endpoints,
  CAST((SELECT count(*) FROM ids WHERE ids.run_id = r.run_id AND id NOT IN (SELECT id FROM ends)) AS BIGINT) AS off_graph_ids
FROM (SELECT DISTINCT run_id FROM claimed_labels) r
