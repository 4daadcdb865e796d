SELECT string_agg(list_error, ' | ' ORDER BY source_order, parent_resource)
FROM subscriptions
WHERE list_error <> ''
