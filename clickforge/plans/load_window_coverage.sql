-- Hong Kong days of daily configs, from each config's first run start to the day before the clock's
-- business day (2025-06-29), that no run whose latest state is 'success' fully covers.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY config_id, environment_name, run_id
                 ORDER BY version DESC, update_timestamp DESC, create_timestamp DESC, last_known_status) AS rn
                 FROM run_ledger) WHERE rn = 1),
runs AS (SELECT l.* FROM latest l JOIN load_config c ON c.config_id = l.config_id
         AND c.environment_name = l.environment_name AND c.run_frequency = 'daily'),
first AS (SELECT config_id, environment_name,
                 min(CAST(timezone('Asia/Hong_Kong', start_run_timestamp) AS DATE)) AS first_day
          FROM runs WHERE start_run_timestamp IS NOT NULL GROUP BY ALL),
cal AS (SELECT config_id, environment_name,
               CAST(unnest(generate_series(first_day, DATE '2025-06-28', INTERVAL 1 DAY)) AS DATE) AS day FROM first),
bounds AS (SELECT *, make_timestamptz(year(day), month(day), day(day), 0, 0, 0, 'Asia/Hong_Kong') AS lo,
                  make_timestamptz(year(day + 1), month(day + 1), day(day + 1), 0, 0, 0, 'Asia/Hong_Kong') AS hi FROM cal),
marks AS (
  SELECT b.config_id, b.environment_name, b.day,
         count(*) FILTER (WHERE r.last_known_status = 'success') AS n_success,
         count(*) FILTER (WHERE r.last_known_status = 'failed') AS n_failed_runs
  FROM bounds b LEFT JOIN runs r ON r.config_id = b.config_id AND r.environment_name = b.environment_name
   AND r.start_run_timestamp <= b.lo AND r.end_run_timestamp >= b.hi
  GROUP BY ALL)
SELECT config_id, environment_name, day, n_failed_runs FROM marks WHERE n_success = 0
