WITH RECURSIVE $bars, $peer_pairs,
links AS MATERIALIZED (SELECT ticker AS reached, peer FROM peer_pairs WHERE round(correlation, 9) >= 0.6),
reach(ticker, reached) AS (
    SELECT ticker, ticker FROM bars
    UNION
    SELECT ticker, peer FROM reach JOIN links USING (reached)
)
SELECT ticker, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ticker
