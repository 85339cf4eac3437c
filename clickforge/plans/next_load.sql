-- Lowest pending config per (group, environment), or '-99'.
WITH pairs AS (SELECT DISTINCT group_id, environment_name FROM load_config),
pending AS (
  SELECT c.config_id, c.group_id, c.environment_name FROM load_config c
  WHERE c.active_flag = 'y' AND c.run_mode = 'batch'
    AND NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.config_id = c.config_id
                    AND r.end_run_timestamp = TIMESTAMPTZ '2025-06-28 16:00:00+00'
                    AND r.last_known_status IN ('success', 'failed'))),
best AS (SELECT group_id, environment_name, min(config_id) AS config_id FROM pending GROUP BY ALL)
SELECT p.group_id, p.environment_name, b.config_id,
       CASE WHEN b.config_id IS NULL THEN '-99' ELSE '0' END AS code,
       CASE WHEN b.config_id IS NULL THEN 'Nothing more to process' ELSE 'success' END AS message
FROM pairs p LEFT JOIN best b USING (group_id, environment_name)
