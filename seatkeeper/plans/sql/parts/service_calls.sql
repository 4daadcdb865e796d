SELECT * FROM {{entries}} WHERE service_name = 'assist.api.example'
