-- One variable per account and derived name: the id of the largest-pos tag.
WITH named AS (
    SELECT account_id, pos, tag_id, name,
           regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
    FROM feed_tags
)
SELECT account_id, var_name, CAST(arg_max(tag_id, pos) AS VARCHAR) AS var_value, arg_max(name, pos) AS tag_name
FROM named
GROUP BY account_id, var_name
