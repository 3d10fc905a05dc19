-- Remote searches with literal tag ids turned into tag-variable placeholders, one variable after another.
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
)
SELECT account_id, pos, name, query FROM templated
