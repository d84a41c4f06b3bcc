-- Edge files with an invalid line: the first one and its text, bad and total line counts.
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
  FROM parsed)
SELECT path, min(line_no) FILTER (WHERE NOT valid) AS first_bad_line,
       arg_min(line, line_no) FILTER (WHERE NOT valid) AS first_bad_text,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS bad_lines, CAST(count(*) AS BIGINT) AS total_lines
FROM edges_parsed GROUP BY path HAVING count(*) FILTER (WHERE NOT valid) > 0
