-- The largest id and the row count of each table.
SELECT 'hub_users' AS table_name, 'user_id' AS id_column, max(user_id)::BIGINT AS max_id, count(*)::BIGINT AS rows FROM hub_users
UNION ALL SELECT 'hub_namespaces', 'namespace_id', max(namespace_id), count(*) FROM hub_namespaces
UNION ALL SELECT 'repositories', 'repo_id', max(repo_id), count(*) FROM repositories
UNION ALL SELECT 'repo_assets', 'asset_id', max(asset_id), count(*) FROM repo_assets
UNION ALL SELECT 'repo_files', 'file_id', max(file_id), count(*) FROM repo_files
UNION ALL SELECT 'mirror_changes', 'change_id', max(change_id), count(*) FROM mirror_changes
UNION ALL SELECT 'model_requests', 'record_id', max(record_id), count(*) FROM model_requests
UNION ALL SELECT 'usage_events', 'event_id', max(event_id), count(*) FROM usage_events
UNION ALL SELECT 'resource_specs', 'resource_id', max(resource_id), count(*) FROM resource_specs
