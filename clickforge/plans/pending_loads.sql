-- Active batch configs without a success or failed run ending at today's Hong Kong midnight.
SELECT c.config_id, c.group_id, c.environment_name
FROM load_config c
WHERE c.active_flag = 'y' AND c.run_mode = 'batch'
  AND NOT EXISTS (
    SELECT 1 FROM run_ledger r
    WHERE r.config_id = c.config_id
      AND r.end_run_timestamp = TIMESTAMPTZ '2025-06-28 16:00:00+00'
      AND r.last_known_status IN ('success', 'failed'))
