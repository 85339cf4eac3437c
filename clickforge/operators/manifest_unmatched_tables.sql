-- Valid table lines naming a table without any lake file.
WITH l AS (
  SELECT manifest, line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x)) AS f
  FROM copy_manifests),
k AS (SELECT *, list_max(list_filter(list_transform(generate_series(1, len(f)), lambda i: CASE WHEN f[i] <> '' THEN i END),
                                     lambda x: x IS NOT NULL)) AS last FROM l),
g AS (SELECT manifest, line_no, f[1:last] AS f FROM k WHERE last IS NOT NULL),
p AS (SELECT manifest, line_no, f, manifest LIKE '%\_ehub.txt' ESCAPE '\' AS archive,
             nullif(f[1], '') AS f1, nullif(f[2], '') AS f2, nullif(f[3], '') AS f3,
             nullif(f[4], '') AS f4, nullif(f[5], '') AS f5 FROM g),
d AS (SELECT *,
        CASE WHEN regexp_full_match(f2, '[0-9]{4}([-/])[0-9]{2}[-/][0-9]{2}') AND (regexp_full_match(f2, '[0-9-]+') OR regexp_full_match(f2, '[0-9/]+'))
             THEN CAST(try_strptime(replace(f2, '/', '-'), '%Y-%m-%d') AS DATE) END AS d2,
        CASE WHEN regexp_full_match(f3, '[0-9]{4}([-/])[0-9]{2}[-/][0-9]{2}') AND (regexp_full_match(f3, '[0-9-]+') OR regexp_full_match(f3, '[0-9/]+'))
             THEN CAST(try_strptime(replace(f3, '/', '-'), '%Y-%m-%d') AS DATE) END AS d3 FROM p),
manifest_rows AS (
  SELECT manifest, line_no, CASE WHEN archive THEN 'archive' ELSE 'table' END AS kind,
         CASE WHEN NOT archive THEN f1 END AS "table",
         CASE WHEN NOT archive THEN coalesce(d2, CASE WHEN f2 IS NULL THEN DATE '2025-06-29' END) END AS start_date,
         CASE WHEN NOT archive THEN coalesce(d3, CASE WHEN f3 IS NULL THEN DATE '9999-12-31' END) END AS end_date,
         CASE WHEN archive THEN f1 END AS namespace, CASE WHEN archive THEN f2 END AS hub,
         CASE WHEN archive THEN coalesce(f3, '*') END AS year, CASE WHEN archive THEN coalesce(f4, '*') END AS month,
         CASE WHEN archive THEN coalesce(f5, '*') END AS day,
         CASE WHEN archive THEN f1 IS NOT NULL AND f2 IS NOT NULL
              ELSE f1 IS NOT NULL AND (f2 IS NULL OR d2 IS NOT NULL) AND (f3 IS NULL OR d3 IS NOT NULL) END AS valid
  FROM d),
lake AS (
  SELECT blob_name, content_length, string_split(blob_name, '/') AS seg FROM lake_blobs),
files AS (
  SELECT blob_name, content_length, seg[1] || '/' || seg[2] AS table_name,
         CASE WHEN len(seg) >= 4 AND regexp_full_match(seg[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(strptime(seg[3], '%Y-%m-%d') AS DATE) END AS file_date FROM lake)
SELECT manifest, line_no, "table" FROM manifest_rows m WHERE kind = 'table' AND valid
  AND NOT EXISTS (SELECT 1 FROM files f WHERE f.table_name = m."table")
