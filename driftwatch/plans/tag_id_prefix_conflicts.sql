-- Pairs of pulled tag variables whose ids are proper digit prefixes of one another.
WITH pulled AS (
    SELECT account_id, var_name, CAST(arg_max(tag_id, pos) AS VARCHAR) AS var_value
    FROM (SELECT account_id, pos, tag_id,
                 regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
          FROM feed_tags)
    GROUP BY account_id, var_name
)
SELECT s.account_id, s.var_name AS short_var, s.var_value AS short_id, l.var_name AS long_var, l.var_value AS long_id,
       s.var_name < l.var_name AS corrupts
FROM pulled s JOIN pulled l ON s.account_id = l.account_id
WHERE length(s.var_value) < length(l.var_value) AND starts_with(l.var_value, s.var_value)
