-- Per tag: remote searches holding an exact reference to its id, and those that only contain its id as a prefix.
WITH tags AS (
    SELECT account_id, pos, tag_id, name, CAST(tag_id AS VARCHAR) AS id FROM feed_tags
),
refs AS (
    SELECT DISTINCT account_id, pos, coalesce(nullif(ltrim(run, '0'), ''), '0') AS id
    FROM (SELECT account_id, pos, unnest(regexp_extract_all(query, 'tag_id:([0-9]+)', 1)) AS run FROM remote_searches)
),
flags AS (
    SELECT t.account_id, t.pos,
           EXISTS (SELECT 1 FROM refs r WHERE r.account_id = t.account_id AND r.pos = s.pos AND r.id = t.id) AS exact,
           contains(s.query, 'tag_id:' || t.id) AS mentions
    FROM tags t
    JOIN remote_searches s ON s.account_id = t.account_id
)
SELECT t.account_id, t.pos, t.tag_id, t.name,
       coalesce(sum(CASE WHEN f.exact THEN 1 ELSE 0 END), 0) AS searches,
       coalesce(sum(CASE WHEN f.mentions AND NOT f.exact THEN 1 ELSE 0 END), 0) AS prefix_only
FROM tags t
LEFT JOIN flags f ON f.account_id = t.account_id AND f.pos = t.pos
GROUP BY t.account_id, t.pos, t.tag_id, t.name
