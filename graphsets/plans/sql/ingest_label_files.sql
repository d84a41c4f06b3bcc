-- Distinct labels of raw labelling files that are all valid and conflict-free.
WITH label_once AS (SELECT DISTINCT path, line_no, line FROM label_lines),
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
  LEFT JOIN label_conflicts c USING (path))
SELECT DISTINCT path, id, state FROM labels_parsed WHERE path IN (SELECT path FROM label_status WHERE accepted)
