-- Latest successful window end, highest run id and distinct runs per (config, environment).
SELECT config_id, environment_name,
       max(CASE WHEN last_known_status = 'success' THEN end_run_timestamp END) AS last_success_end,
       max(run_id) AS max_run_id, count(DISTINCT run_id) AS n_runs
FROM run_ledger GROUP BY ALL
