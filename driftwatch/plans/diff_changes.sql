-- Change set per configured account (values HTML-escaped when rendered): the creates,
-- updates and deletes that make the service's saved searches match the config.
WITH RECURSIVE
pulled AS (
    SELECT account_id, var_name, CAST(arg_max(tag_id, pos) AS VARCHAR) AS var_value
    FROM (SELECT account_id, pos, tag_id,
                 regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
          FROM feed_tags)
    GROUP BY account_id, var_name
),
tag_pairs AS (
    SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY var_name) AS k,
           'tag_id:' || var_value AS needle, 'tag_id:{{ ' || var_name || ' }}' AS repl
    FROM pulled
),
-- Tag ids become placeholders one variable after another, each on the previous result.
steps(account_id, pos, name, k, query) AS (
    SELECT account_id, pos, name, 0, query FROM (SELECT DISTINCT account_id, pos, name, query FROM remote_searches)
    UNION ALL
    SELECT s.account_id, s.pos, s.name, s.k + 1, replace(s.query, p.needle, p.repl)
    FROM steps s JOIN tag_pairs p ON p.account_id = s.account_id AND p.k = s.k + 1
),
templated AS (
    SELECT account_id, pos, name, query FROM steps
    QUALIFY row_number() OVER (PARTITION BY account_id, pos ORDER BY k DESC) = 1
),
var_maps AS (
    SELECT 'desired' AS side, account_id, map_from_entries(list({'k': var_name, 'v': var_value})) AS vars
    FROM (SELECT DISTINCT account_id, var_name, var_value FROM local_vars) GROUP BY account_id
    UNION ALL
    SELECT 'current', account_id, map_from_entries(list({'k': var_name, 'v': var_value})) FROM pulled GROUP BY account_id
),
side_rows AS (
    SELECT 'desired' AS side, account_id, pos, name, query FROM (SELECT DISTINCT account_id, pos, name, query FROM local_searches)
    UNION ALL
    SELECT 'current', account_id, pos, name, query FROM templated
),
parsed AS (
    SELECT r.*, m.vars,
           regexp_split_to_array(r.query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}') AS pieces,
           regexp_extract_all(r.query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', 1) AS names
    FROM side_rows r
    JOIN (SELECT account_id FROM accounts WHERE has_config) a ON a.account_id = r.account_id
    LEFT JOIN var_maps m ON m.side = r.side AND m.account_id = r.account_id
),
checked AS (
    SELECT *,
           contains(query, '{{{') OR contains(query, '\{{')
           OR contains(regexp_replace(query, '\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}', '', 'g'), '{{')
           OR list_has_any(names, ['this', 'else']) AS bad
    FROM parsed
),
rendered AS (
    SELECT r.side, r.account_id, r.pos, r.name, r.query, r.bad,
           CASE WHEN NOT r.bad THEN array_to_string(list_transform(range(1, len(r.pieces) + 1),
               lambda i: r.pieces[i] || CASE WHEN i <= len(r.names) THEN replace(replace(replace(replace(replace(replace(replace(coalesce(r.vars[r.names[i]], ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '`', '&#x60;'), '=', '&#x3D;') ELSE '' END), '') END AS rendered
    FROM checked r
),
withheld AS (SELECT DISTINCT account_id FROM rendered WHERE bad),
latest AS (
    SELECT side, account_id, name, arg_max(rendered, pos) AS rendered, arg_max(query, pos) AS template
    FROM rendered
    WHERE account_id NOT IN (SELECT account_id FROM withheld)
    GROUP BY side, account_id, name
),
d AS (SELECT * FROM latest WHERE side = 'desired'),
c AS (SELECT * FROM latest WHERE side = 'current'),
changes AS (
    SELECT coalesce(d.account_id, c.account_id) AS account_id, coalesce(d.name, c.name) AS name,
           CASE WHEN c.name IS NULL THEN 'create' WHEN d.name IS NULL THEN 'delete' ELSE 'update' END AS op,
           CASE WHEN d.name IS NULL THEN c.template ELSE d.template END AS template,
           c.rendered AS old_query, d.rendered AS new_query
    FROM d FULL OUTER JOIN c ON d.account_id = c.account_id AND d.name = c.name
    WHERE d.rendered IS DISTINCT FROM c.rendered
)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY op = 'delete', name) AS INTEGER) AS seq,
       name, op, template, old_query, new_query
FROM changes
