-- Saved variables named by no placeholder in the account's searches or in its other variables' values.
WITH used_in_searches AS (
    SELECT DISTINCT account_id,
           unnest(regexp_extract_all(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', 1)) AS var_name
    FROM local_searches
),
used_in_vars AS (
    SELECT DISTINCT account_id, owner, var_name
    FROM (SELECT account_id, var_name AS owner,
                 unnest(regexp_extract_all(var_value, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', 1)) AS var_name
          FROM local_vars)
)
SELECT v.account_id, v.var_name, v.var_value
FROM local_vars v
WHERE NOT EXISTS (SELECT 1 FROM used_in_searches u WHERE u.account_id = v.account_id AND u.var_name = v.var_name)
  AND NOT EXISTS (SELECT 1 FROM used_in_vars u
                  WHERE u.account_id = v.account_id AND u.var_name = v.var_name AND u.owner <> v.var_name)
