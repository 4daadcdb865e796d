SELECT * FROM {{stream_daily_usage}} WHERE usage_day >= DATE '2023-12-31'
