-- Configs per (group, environment), whatever their flag, mode or frequency.
SELECT group_id, environment_name, count(*) AS n_configs FROM load_config GROUP BY ALL
