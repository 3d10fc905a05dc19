-- Remote searches turned into templates: tag ids become tag variables, then local
-- variable values become placeholders, each replacement on the previous result.
WITH RECURSIVE
pulled AS (
    SELECT account_id, var_name, CAST(arg_max(tag_id, pos) AS VARCHAR) AS var_value
    FROM (SELECT account_id, pos, tag_id,
                 regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
          FROM feed_tags)
    GROUP BY account_id, var_name
),
replacements AS (
    SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY step, var_name) AS k, needle, repl
    FROM (
        SELECT account_id, 1 AS step, var_name, 'tag_id:' || var_value AS needle, 'tag_id:{{ ' || var_name || ' }}' AS repl
        FROM pulled
        UNION ALL
        SELECT v.account_id, 2, v.var_name, v.var_value, '{{ ' || v.var_name || ' }}'
        FROM (SELECT DISTINCT account_id, var_name, var_value FROM local_vars) v
        JOIN accounts a ON a.account_id = v.account_id AND a.has_config
        WHERE v.var_value <> ''
    )
),
steps(account_id, pos, name, k, query) AS (
    SELECT account_id, pos, name, 0, query FROM (SELECT DISTINCT account_id, pos, name, query FROM remote_searches)
    UNION ALL
    SELECT s.account_id, s.pos, s.name, s.k + 1, replace(s.query, r.needle, r.repl)
    FROM steps s JOIN replacements r ON r.account_id = s.account_id AND r.k = s.k + 1
)
SELECT account_id, pos, name, query FROM steps
QUALIFY row_number() OVER (PARTITION BY account_id, pos ORDER BY k DESC) = 1
