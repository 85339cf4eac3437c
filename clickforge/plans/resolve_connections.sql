-- Every (config, connection) pair matching on environment and connection name exactly.
SELECT c.config_id, c.environment_name, c.event_struct_layout, k.event_namespace, k.event_hub,
       k.event_consumer_group, k.event_storage_account, k.event_container_name, k.event_folder_location,
       k.kv_scope, k.secret_url
FROM load_config c JOIN conn_config k ON k.env = c.environment_name AND k.db_name = c.conn_name
