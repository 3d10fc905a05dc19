-- Names used more than once per account on either side.
SELECT account_id, side, name, count(*) AS copies, max(pos) AS winning_pos, count(DISTINCT query) AS distinct_queries
FROM (
    SELECT account_id, 'local' AS side, name, pos, query FROM local_searches
    UNION ALL
    SELECT account_id, 'remote' AS side, name, pos, query FROM remote_searches
)
GROUP BY account_id, side, name
HAVING count(*) >= 2
