SELECT * FROM {{layers_by_minute}}
