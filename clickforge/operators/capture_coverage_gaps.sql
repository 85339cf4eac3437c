-- Hours of each hub partition between its first and last capture file with no file above 508 bytes.
WITH f AS (
  SELECT string_split(blob_name, '/') AS seg, content_length FROM capture_blobs
  WHERE blob_name LIKE '%.avro' AND len(string_split(blob_name, '/')) = 9),
h AS (SELECT seg[1] AS namespace, seg[2] AS hub, seg[3] AS partition,
             make_timestamptz(CAST(seg[4] AS INT), CAST(seg[5] AS INT), CAST(seg[6] AS INT), CAST(seg[7] AS INT), 0, 0, 'UTC') AS hour_start,
             content_length FROM f),
span AS (SELECT namespace, hub, partition, min(hour_start) AS lo, max(hour_start) AS hi FROM h GROUP BY ALL),
hours AS (SELECT namespace, hub, partition, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span),
per AS (SELECT namespace, hub, partition, hour_start, count(*) FILTER (WHERE content_length > 508) AS full_files,
               count(*) FILTER (WHERE content_length <= 508) AS hdr FROM h GROUP BY ALL)
SELECT x.namespace, x.hub, x.partition, x.hour_start, coalesce(p.hdr, 0) AS n_header_only
FROM hours x LEFT JOIN per p USING (namespace, hub, partition, hour_start)
WHERE coalesce(p.full_files, 0) = 0
