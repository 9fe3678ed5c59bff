SELECT DISTINCT ON (model, step_no) model, step_no, chr(64 + step_no) || '.' || from_state || ' -> ' || to_state AS label,
       from_state || '____' || to_state AS column_name
FROM step_model
