SELECT * FROM stored_popularity
