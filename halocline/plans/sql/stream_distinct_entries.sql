SELECT DISTINCT path, date_update, file_name FROM weekly_entries
