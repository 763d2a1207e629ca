WITH $bars, $peer_pairs
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INT AS place,
       peer, shared_days, correlation
FROM peer_pairs
QUALIFY place <= 5
