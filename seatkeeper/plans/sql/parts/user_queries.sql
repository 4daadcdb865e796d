SELECT * FROM {{query_calls}}
WHERE user_email <> '' AND user_email NOT LIKE '%.serviceaccount.example'
