-- Remote searches that filter on a tag id (a maximal digit run after `tag_id:`) the account does not have.
WITH refs AS (
    SELECT DISTINCT account_id, pos, name, unnest(regexp_extract_all(query, 'tag_id:([0-9]+)', 1)) AS ref_id
    FROM remote_searches
),
tags AS (
    SELECT DISTINCT account_id, CAST(tag_id AS VARCHAR) AS id FROM feed_tags
)
SELECT r.account_id, r.pos, r.name, r.ref_id
FROM refs r
LEFT JOIN tags t
  ON t.account_id = r.account_id
 AND t.id = coalesce(nullif(ltrim(r.ref_id, '0'), ''), '0')
WHERE t.id IS NULL
