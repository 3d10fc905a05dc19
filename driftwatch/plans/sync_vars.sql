-- Merged variables: pulled tag variables win, configured local-only variables survive.
WITH pulled AS (
    SELECT account_id, var_name, CAST(arg_max(tag_id, pos) AS VARCHAR) AS var_value
    FROM (SELECT account_id, pos, tag_id,
                 regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
          FROM feed_tags)
    GROUP BY account_id, var_name
), local AS (
    SELECT v.account_id, v.var_name, v.var_value
    FROM local_vars v JOIN accounts a ON a.account_id = v.account_id AND a.has_config
)
SELECT p.account_id, p.var_name, p.var_value FROM pulled p JOIN accounts a USING (account_id)
UNION ALL
SELECT l.account_id, l.var_name, l.var_value FROM local l
WHERE NOT EXISTS (SELECT 1 FROM pulled p WHERE p.account_id = l.account_id AND p.var_name = l.var_name)
