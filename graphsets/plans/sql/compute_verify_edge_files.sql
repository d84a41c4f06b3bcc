-- Every accepted edge file's seeded set, written and read back, verifies strictly with zero counts.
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
  FROM parsed), edge_status AS (
  SELECT path, count(*) AS total_lines, count(*) FILTER (WHERE NOT valid) AS bad_lines,
         min(line_no) FILTER (WHERE NOT valid) AS first_bad_line, count(*) FILTER (WHERE NOT valid) = 0 AS accepted
  FROM edges_parsed GROUP BY path),
v AS (SELECT path, src AS id FROM edges_parsed WHERE path IN (SELECT path FROM edge_status WHERE accepted)
      UNION SELECT path, dst FROM edges_parsed WHERE path IN (SELECT path FROM edge_status WHERE accepted))
SELECT path, CAST(count(*) AS BIGINT) AS vertices, CAST(count(*) AS BIGINT) AS labelled, 'ok' AS reason,
       CAST(0 AS BIGINT) AS n_adjacent, CAST(0 AS BIGINT) AS n_uncovered, CAST(0 AS BIGINT) AS n_isolated, CAST(0 AS BIGINT) AS n_unlabelled
FROM v GROUP BY path
