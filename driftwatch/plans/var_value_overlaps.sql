-- Pairs of an account's non-empty variable values where one occurs inside the other.
SELECT i.account_id, i.var_name AS inner_var, o.var_name AS outer_var, i.var_name < o.var_name AS shadows
FROM local_vars i JOIN local_vars o ON i.account_id = o.account_id AND i.var_name <> o.var_name
WHERE i.var_value <> '' AND o.var_value <> '' AND contains(o.var_value, i.var_value)
