SELECT * FROM {{pairs}}
