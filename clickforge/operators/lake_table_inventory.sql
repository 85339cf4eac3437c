-- Files, formats, empty files, bytes and latest change per lake table and folder date.
WITH s AS (SELECT *, string_split(blob_name, '/') AS seg FROM lake_blobs),
f AS (SELECT seg[1] || '/' || seg[2] AS table_name,
             CASE WHEN len(seg) >= 4 AND regexp_full_match(seg[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  THEN TRY_CAST(strptime(seg[3], '%Y-%m-%d') AS DATE) END AS file_date,
             CASE WHEN contains(seg[len(seg)], '.') THEN lower(regexp_extract(seg[len(seg)], '\.([^.]*)$', 1)) END AS ext,
             content_length, last_modified FROM s)
SELECT table_name, file_date, count(*) AS n_files, sum(content_length) AS total_bytes,
       count(*) FILTER (WHERE ext = 'csv') AS n_csv, count(*) FILTER (WHERE ext = 'json') AS n_json,
       count(*) FILTER (WHERE ext IS NULL OR ext NOT IN ('csv', 'json')) AS n_other,
       count(*) FILTER (WHERE content_length = 0) AS n_empty, max(last_modified) AS last_modified
FROM f GROUP BY ALL
