-- Every tag with the variable name derived from its display name.
SELECT account_id, pos, tag_id, name,
       regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')), '_$', '') || '_tag_id' AS var_name
FROM feed_tags
