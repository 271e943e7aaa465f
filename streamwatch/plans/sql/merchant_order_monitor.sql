SELECT * FROM {{merchant_counts}}
