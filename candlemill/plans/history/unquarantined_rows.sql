-- The sound rows, each once, whose key has no other such row in their batch.
-- Uses: sound_rows
SELECT * FROM (SELECT DISTINCT * FROM sound_rows) QUALIFY count(*) OVER (PARTITION BY batch_id, date, ticker) = 1
