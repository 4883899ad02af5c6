SELECT index_url, modified, path, date_update FROM entries
