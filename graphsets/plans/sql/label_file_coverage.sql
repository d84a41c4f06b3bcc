-- Per verify request pair: how the labelling file covers its graph file (valid lines only).
WITH lines_once AS (SELECT DISTINCT path, line_no, line FROM edge_lines),
fields AS (
  SELECT path, line_no, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
  FROM lines_once),
parsed AS (
  SELECT path, line_no, line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS b
  FROM fields),
edges_parsed AS (
  SELECT path, line_no, line, a IS NOT NULL AND b IS NOT NULL AS valid,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS src,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS dst
  FROM parsed), label_once AS (SELECT DISTINCT path, line_no, line FROM label_lines),
lfields AS (
  SELECT path, line_no, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
  FROM label_once),
lparsed AS (
  SELECT path, line_no, line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS b
  FROM lfields),
labels_parsed AS (
  SELECT path, line_no, line, a IS NOT NULL AND b IS NOT NULL AS valid,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS id,
         CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS state
  FROM lparsed),
label_conflicts AS (
  SELECT path, count(*) AS conflicting_ids, min(first_diff) AS first_conflict_line
  FROM (SELECT path, id, min(CASE WHEN state <> first_state THEN line_no END) AS first_diff, count(DISTINCT state) AS n
        FROM (SELECT path, id, line_no, state,
                     first_value(state) OVER (PARTITION BY path, id ORDER BY line_no) AS first_state
              FROM labels_parsed WHERE valid)
        GROUP BY path, id)
  WHERE n > 1 GROUP BY path),
label_status AS (
  SELECT q.path, q.total_lines, q.bad_lines, q.first_bad_line,
         coalesce(c.conflicting_ids, 0) AS conflicting_ids, c.first_conflict_line,
         q.bad_lines = 0 AND coalesce(c.conflicting_ids, 0) = 0 AS accepted
  FROM (SELECT path, count(*) AS total_lines, count(*) FILTER (WHERE NOT valid) AS bad_lines,
               min(line_no) FILTER (WHERE NOT valid) AS first_bad_line
        FROM labels_parsed GROUP BY path) q
  LEFT JOIN label_conflicts c USING (path)),
req AS (SELECT args[2] AS graph_path, args[3] AS labels_path FROM job_requests WHERE len(args) = 3 AND args[1] = 'verify'),
pairs AS (SELECT DISTINCT graph_path, labels_path FROM req
          WHERE graph_path IN (SELECT path FROM edge_lines) AND labels_path IN (SELECT path FROM label_lines)),
gv AS (SELECT path, src AS id FROM edges_parsed WHERE valid UNION SELECT path, dst FROM edges_parsed WHERE valid),
lv AS (SELECT path, id, count(DISTINCT state) AS n_states, bool_or(state NOT IN (1, -1)) AS odd
       FROM labels_parsed WHERE valid GROUP BY path, id)
SELECT p.graph_path, p.labels_path,
  CAST((SELECT count(*) FROM gv WHERE gv.path = p.graph_path) AS BIGINT) AS graph_vertices,
  CAST((SELECT count(*) FROM lv WHERE lv.path = p.labels_path) AS BIGINT) AS labelled_ids,
  CAST((SELECT count(*) FROM gv WHERE gv.path = p.graph_path AND gv.id NOT IN (SELECT id FROM lv WHERE lv.path = p.labels_path)) AS BIGINT) AS missing,
  CAST((SELECT count(*) FROM lv WHERE lv.path = p.labels_path AND lv.id NOT IN (SELECT id FROM gv WHERE gv.path = p.graph_path)) AS BIGINT) AS extra,
  CAST((SELECT count(*) FROM lv WHERE lv.path = p.labels_path AND lv.odd) AS BIGINT) AS other_states,
  CAST((SELECT count(*) FROM lv WHERE lv.path = p.labels_path AND lv.n_states > 1) AS BIGINT) AS conflicting
FROM pairs p
