-- Per raw edge file: lines, valid lines, vertices, loop lines, distinct edges and acceptance.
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
SELECT path, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_lines,
  CAST((SELECT count(*) FROM (SELECT src AS id FROM edges_parsed e WHERE e.valid AND e.path = o.path
                              UNION SELECT dst FROM edges_parsed e WHERE e.valid AND e.path = o.path)) AS BIGINT) AS vertices,
  CAST(count(*) FILTER (WHERE valid AND src = dst) AS BIGINT) AS loop_lines,
  CAST((SELECT count(*) FROM (SELECT DISTINCT least(src, dst), greatest(src, dst) FROM edges_parsed e
                              WHERE e.valid AND e.path = o.path AND src <> dst)) AS BIGINT) AS edges,
  count(*) = count(*) FILTER (WHERE valid) AS accepted
FROM edges_parsed o GROUP BY path
