-- Strict verdict per distinct (graph file, labelling file) pair named in verify requests.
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
  FROM edges_parsed GROUP BY path), label_once AS (SELECT DISTINCT path, line_no, line FROM label_lines),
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
req AS (SELECT request_id, args[2] AS graph_path, args[3] AS labels_path FROM job_requests
        WHERE len(args) = 3 AND args[1] = 'verify'),
ok_pairs AS (SELECT DISTINCT graph_path, labels_path FROM req
             WHERE graph_path IN (SELECT path FROM edge_status WHERE accepted)
               AND labels_path IN (SELECT path FROM label_status WHERE accepted)),
pe AS (SELECT p.graph_path, p.labels_path, e.src, e.dst FROM ok_pairs p JOIN edges_parsed e ON e.path = p.graph_path),
st AS (SELECT p.graph_path, p.labels_path, l.id, min(l.state) AS state
       FROM ok_pairs p JOIN labels_parsed l ON l.path = p.labels_path GROUP BY ALL),
ends AS (SELECT graph_path, labels_path, src AS id FROM pe UNION SELECT graph_path, labels_path, dst FROM pe),
lf_ends AS (SELECT graph_path, labels_path, src AS id FROM pe WHERE src <> dst UNION SELECT graph_path, labels_path, dst FROM pe WHERE src <> dst),
pp AS (SELECT DISTINCT graph_path, labels_path, least(src, dst) AS a, greatest(src, dst) AS b FROM pe WHERE src <> dst),
mem AS (SELECT graph_path, labels_path, id FROM st WHERE state = 1),
nb AS (SELECT graph_path, labels_path, a AS id, b AS nbr FROM pp UNION ALL SELECT graph_path, labels_path, b, a FROM pp),
covered AS (SELECT DISTINCT nb.graph_path, nb.labels_path, nb.id FROM nb JOIN mem USING (graph_path, labels_path)
            WHERE mem.id = nb.nbr),
half AS MATERIALIZED (SELECT pp.graph_path, pp.labels_path, pp.b FROM pp JOIN mem m1
                      ON m1.graph_path = pp.graph_path AND m1.labels_path = pp.labels_path AND m1.id = pp.a),
adj AS MATERIALIZED (SELECT half.graph_path, half.labels_path, count(*) AS n FROM half JOIN mem m2
                     ON m2.graph_path = half.graph_path AND m2.labels_path = half.labels_path AND m2.id = half.b GROUP BY 1, 2),
verdict AS (
  SELECT p.graph_path, p.labels_path,
    coalesce((SELECT n FROM adj WHERE adj.graph_path = p.graph_path AND adj.labels_path = p.labels_path), 0) AS n_adjacent,
    (SELECT count(DISTINCT pe.src) FROM pe JOIN mem ON mem.graph_path = pe.graph_path AND mem.labels_path = pe.labels_path AND mem.id = pe.src
     WHERE pe.src = pe.dst AND pe.graph_path = p.graph_path AND pe.labels_path = p.labels_path) AS n_self_loop,
    (SELECT count(*) FROM st WHERE st.graph_path = p.graph_path AND st.labels_path = p.labels_path AND st.state = -1
       AND EXISTS (SELECT 1 FROM lf_ends x WHERE x.graph_path = st.graph_path AND x.labels_path = st.labels_path AND x.id = st.id)
       AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.graph_path = st.graph_path AND c.labels_path = st.labels_path AND c.id = st.id)) AS n_uncovered,
    (SELECT count(*) FROM st WHERE st.graph_path = p.graph_path AND st.labels_path = p.labels_path AND st.state = -1
       AND NOT EXISTS (SELECT 1 FROM lf_ends x WHERE x.graph_path = st.graph_path AND x.labels_path = st.labels_path AND x.id = st.id)) AS n_isolated,
    (SELECT count(*) FROM (SELECT id FROM st WHERE st.graph_path = p.graph_path AND st.labels_path = p.labels_path
                           UNION SELECT id FROM ends WHERE ends.graph_path = p.graph_path AND ends.labels_path = p.labels_path) v
     WHERE v.id NOT IN (SELECT id FROM st WHERE st.graph_path = p.graph_path AND st.labels_path = p.labels_path AND state IN (1, -1))) AS n_unlabelled
  FROM ok_pairs p),
pairs AS (SELECT DISTINCT graph_path, labels_path FROM req
          WHERE graph_path IN (SELECT path FROM edge_status) AND labels_path IN (SELECT path FROM label_status)),
strict AS (SELECT *, CASE WHEN n_adjacent > 0 THEN 'independence' WHEN n_uncovered + n_isolated > 0 THEN 'maximality'
                          WHEN n_unlabelled > 0 THEN 'incomplete' ELSE 'ok' END AS reason FROM verdict)
SELECT p.graph_path, p.labels_path, coalesce(s.reason, 'bad_input') AS reason,
  CAST(s.n_adjacent AS BIGINT) AS n_adjacent, CAST(s.n_uncovered AS BIGINT) AS n_uncovered,
  CAST(s.n_isolated AS BIGINT) AS n_isolated, CAST(s.n_unlabelled AS BIGINT) AS n_unlabelled
FROM pairs p LEFT JOIN strict s USING (graph_path, labels_path)
