SELECT project_key, old_hash FROM snapshot_merge WHERE change_type = 'delete'
