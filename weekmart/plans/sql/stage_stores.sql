SELECT * FROM staged_stores
