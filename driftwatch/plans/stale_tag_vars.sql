-- Saved *_tag_id variables of configured accounts that no longer match the pulled ones.
WITH pulled AS (
    SELECT account_id, var_name, CAST(arg_max(tag_id, pos) AS VARCHAR) AS var_value
    FROM (SELECT account_id, pos, tag_id,
                 regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
          FROM feed_tags)
    GROUP BY account_id, var_name
)
SELECT v.account_id, v.var_name, v.var_value, p.var_value AS current_value,
       CASE WHEN p.var_value IS NULL THEN 'orphan' ELSE 'stale' END AS status
FROM local_vars v
JOIN accounts a ON a.account_id = v.account_id AND a.has_config
LEFT JOIN pulled p ON p.account_id = v.account_id AND p.var_name = v.var_name
WHERE v.var_name LIKE '%\_tag\_id' ESCAPE '\' AND (p.var_value IS NULL OR p.var_value <> v.var_value)
