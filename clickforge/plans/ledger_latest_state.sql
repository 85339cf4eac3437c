-- Latest state per run: highest version, then latest update and create time, then status ascending.
SELECT run_id, config_id, environment_name, start_run_timestamp, end_run_timestamp, target_table_name,
       last_known_status, first_processed_record_timestamp, last_processed_record_timestamp,
       final_records_processed, create_timestamp, update_timestamp, version
FROM (SELECT *, row_number() OVER (PARTITION BY config_id, environment_name, run_id
                                   ORDER BY version DESC, update_timestamp DESC, create_timestamp DESC,
                                            last_known_status ASC) AS rn
      FROM (SELECT DISTINCT * FROM run_ledger))
WHERE rn = 1
