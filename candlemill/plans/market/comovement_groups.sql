-- Uses: return_vectors
WITH RECURSIVE links AS (
    SELECT a.ticker, b.ticker AS other FROM return_vectors a JOIN return_vectors b USING (bar_day)
    GROUP BY ALL HAVING corr(a.entry, b.entry) >= 0.9
), chains AS (
    SELECT * FROM links
    UNION
    SELECT chains.ticker, links.other FROM chains JOIN links ON chains.other = links.ticker
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM chains GROUP BY ticker
