SELECT * FROM {{bank_counts}}
