-- The last search (largest pos) of every exact name per account, with the copy count.
SELECT account_id, name, arg_max(pos, pos) AS pos, arg_max(query, pos) AS query, count(*) AS copies
FROM local_searches
GROUP BY account_id, name
