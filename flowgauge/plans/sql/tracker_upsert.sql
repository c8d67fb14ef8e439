SELECT * FROM stored_tracker
