-- Saved-search templates rendered with the account's variables, substituted values HTML-escaped.
WITH vars AS (
    SELECT account_id, map_from_entries(list({'k': var_name, 'v': var_value})) AS vars
    FROM (SELECT DISTINCT account_id, var_name, var_value FROM local_vars)
    GROUP BY account_id
),
valid AS (
    SELECT account_id, pos, name, query,
           regexp_split_to_array(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}') AS pieces,
           regexp_extract_all(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', 1) AS names
    FROM (SELECT DISTINCT account_id, pos, name, query FROM local_searches)
    WHERE NOT contains(query, '{{{')
      AND NOT contains(query, '\{{')
      AND NOT contains(regexp_replace(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', '', 'g'), '{{')
)
SELECT s.account_id, s.pos, s.name, s.query,
       array_to_string(list_transform(range(1, len(s.pieces) + 1),
           lambda i: s.pieces[i] || CASE WHEN i <= len(s.names) THEN replace(replace(replace(replace(replace(replace(replace(coalesce(v.vars[s.names[i]], ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '`', '&#x60;'), '=', '&#x3D;') ELSE '' END), '') AS rendered
FROM valid s
LEFT JOIN vars v ON v.account_id = s.account_id
WHERE NOT list_has_any(s.names, ['this', 'else'])
