-- Fetches first landed after a newer fetch (larger fetched_at) of the same account and endpoint had landed.
WITH first_landing AS (
    SELECT fetch_id, account_id, endpoint, fetched_at, landed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at, account_id, endpoint, fetched_at) AS rn FROM api_snapshots)
    WHERE rn = 1
)
SELECT f.fetch_id, f.account_id, f.endpoint, f.fetched_at, f.landed_at, count(*) AS newer_count
FROM first_landing f
JOIN first_landing g
  ON g.account_id = f.account_id AND g.endpoint = f.endpoint
 AND g.fetched_at > f.fetched_at AND g.landed_at < f.landed_at
GROUP BY f.fetch_id, f.account_id, f.endpoint, f.fetched_at, f.landed_at
