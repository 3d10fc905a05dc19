-- Every tag with its variable name, the value that name finally gets and whether it wins.
WITH named AS (
    SELECT account_id, pos, tag_id, name,
           regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
    FROM feed_tags
), winners AS (
    SELECT account_id, var_name, max(pos) AS win_pos, arg_max(tag_id, pos) AS win_id FROM named GROUP BY ALL
)
SELECT n.account_id, n.pos, n.tag_id, n.name, n.var_name, CAST(w.win_id AS VARCHAR) AS var_value, n.pos = w.win_pos AS wins
FROM named n JOIN winners w USING (account_id, var_name)
