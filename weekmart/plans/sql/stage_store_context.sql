SELECT * FROM staged_context
