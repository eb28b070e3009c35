SELECT * EXCLUDE (started_at) FROM @synced_lines
