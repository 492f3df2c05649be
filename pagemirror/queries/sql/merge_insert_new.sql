SELECT project_key, new_hash FROM snapshot_merge WHERE change_type = 'insert'
