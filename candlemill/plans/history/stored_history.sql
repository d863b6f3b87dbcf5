-- The history before any load.
SELECT * FROM stored_bars
