SELECT * FROM {{audited_days}}
