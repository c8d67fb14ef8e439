SELECT * FROM live_tracker
