SELECT project_key, old_hash, new_hash FROM snapshot_merge WHERE change_type = 'update'
