-- Placeholders of valid saved-search templates that name no variable of the account.
WITH valid AS (
    SELECT account_id, pos, name, query,
           regexp_extract_all(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', 1) AS names
    FROM local_searches
    WHERE NOT contains(query, '{{{')
      AND NOT contains(query, '\{{')
      AND NOT contains(regexp_replace(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', '', 'g'), '{{')
),
named AS (
    SELECT DISTINCT account_id, pos, name, unnest(names) AS var_name
    FROM valid
    WHERE NOT list_has_any(names, ['this', 'else'])
)
SELECT n.account_id, n.pos, n.name, n.var_name
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM local_vars v WHERE v.account_id = n.account_id AND v.var_name = n.var_name)
