-- Next run of every config in its own environment, without overrides.
WITH hwm AS (
  SELECT config_id, environment_name, max(run_id) AS max_run_id,
         max(CASE WHEN last_known_status = 'success' THEN end_run_timestamp END) AS last_success_end
  FROM run_ledger GROUP BY ALL)
SELECT coalesce(h.max_run_id, 0) + 1 AS run_id, c.config_id, c.environment_name,
       CASE WHEN c.run_frequency = 'daily'
            THEN coalesce(h.last_success_end, TIMESTAMPTZ '2025-06-27 16:00:00+00') END AS start_run_timestamp,
       CASE WHEN c.run_frequency = 'daily' THEN TIMESTAMPTZ '2025-06-28 16:00:00+00' END AS end_run_timestamp,
       c.target_table_name, 'running' AS last_known_status,
       CAST(NULL AS TIMESTAMPTZ) AS first_processed_record_timestamp,
       CAST(NULL AS TIMESTAMPTZ) AS last_processed_record_timestamp,
       CAST(NULL AS BIGINT) AS final_records_processed,
       TIMESTAMPTZ '2025-06-29 01:00:00+00' AS create_timestamp,
       TIMESTAMPTZ '2025-06-29 01:00:00+00' AS update_timestamp, 1 AS version
FROM load_config c LEFT JOIN hwm h USING (config_id, environment_name)
