-- The history of a cold start.
SELECT * FROM stored_bars WHERE false
