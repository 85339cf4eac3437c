-- Batches, runs, rows and busy time per stream and UTC hour, one record per (query, run, batch).
WITH p AS (
  SELECT sampled_at, json_extract_string(progress_json, '$.id') AS query_id,
         json_extract_string(progress_json, '$.runId') AS run_id,
         TRY_CAST(json_extract(progress_json, '$.batchId') AS BIGINT) AS batch_id,
         json_extract_string(progress_json, '$.name') AS query_name,
         CAST(json_extract_string(progress_json, '$.timestamp') AS TIMESTAMPTZ) AS batch_timestamp,
         TRY_CAST(json_extract(progress_json, '$.numInputRows') AS BIGINT) AS num_input_rows,
         TRY_CAST(json_extract(progress_json, '$.durationMs.triggerExecution') AS BIGINT) AS trig
  FROM progress_samples WHERE json_valid(progress_json)),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id, run_id, batch_id ORDER BY sampled_at) AS rn
                     FROM p WHERE query_id IS NOT NULL AND run_id IS NOT NULL AND batch_id IS NOT NULL) WHERE rn = 1)
SELECT query_name, date_trunc('hour', batch_timestamp) AS hour, count(*) AS n_batches, count(DISTINCT run_id) AS n_runs,
       sum(num_input_rows) AS rows, coalesce(sum(trig), 0) / 1000.0 AS busy_s,
       CASE WHEN coalesce(sum(trig), 0) > 0 THEN sum(num_input_rows) / (sum(trig) / 1000.0) END AS rows_per_second,
       max(trig) AS max_trigger_ms
FROM b GROUP BY ALL
