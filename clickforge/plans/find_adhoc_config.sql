-- Lowest batch config serving each (env, namespace, hub) request, or '-98'.
WITH requests AS (
  SELECT DISTINCT env, event_namespace AS namespace, event_hub AS hub FROM conn_config
  UNION SELECT 'prod', 'ns-mobile-hk-1', 'no-such-hub'),
served AS (
  SELECT k.env, k.event_namespace AS namespace, k.event_hub AS hub, min(c.config_id) AS config_id
  FROM load_config c JOIN conn_config k ON k.env = c.environment_name AND k.db_name = c.conn_name
  WHERE c.run_mode = 'batch' GROUP BY ALL)
SELECT r.env, r.namespace, r.hub, s.config_id,
       CASE WHEN s.config_id IS NULL THEN '-98' ELSE '0' END AS code,
       CASE WHEN s.config_id IS NULL THEN 'Incorrect input combination' ELSE 'success' END AS message
FROM requests r LEFT JOIN served s USING (env, namespace, hub)
