SELECT * FROM stored_profiles
