-- Lake files split into database, table, file name, folder date and extension.
WITH s AS (SELECT *, string_split(blob_name, '/') AS seg FROM lake_blobs)
SELECT container, blob_name, seg[1] AS database, seg[1] || '/' || seg[2] AS table_name, seg[len(seg)] AS file_name,
       CASE WHEN len(seg) >= 4 THEN seg[3] END AS date_text,
       CASE WHEN len(seg) >= 4 AND regexp_full_match(seg[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(strptime(seg[3], '%Y-%m-%d') AS DATE) END AS file_date,
       CASE WHEN contains(seg[len(seg)], '.') THEN lower(regexp_extract(seg[len(seg)], '\.([^.]*)$', 1)) END AS extension,
       content_length
FROM s
