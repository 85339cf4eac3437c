-- Runs whose latest state is 'running' and that were created more than six hours before the clock.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY config_id, environment_name, run_id
                 ORDER BY version DESC, update_timestamp DESC, create_timestamp DESC, last_known_status) AS rn
                 FROM run_ledger) WHERE rn = 1)
SELECT config_id, environment_name, run_id, create_timestamp,
       (epoch_us(TIMESTAMPTZ '2025-06-29 01:00:00+00') - epoch_us(create_timestamp)) / 3600e6 AS hours_open
FROM latest
WHERE last_known_status = 'running'
  AND (epoch_us(TIMESTAMPTZ '2025-06-29 01:00:00+00') - epoch_us(create_timestamp)) / 3600e6 > 6
