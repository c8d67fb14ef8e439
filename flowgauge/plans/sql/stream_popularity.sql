SELECT * FROM live_popularity
