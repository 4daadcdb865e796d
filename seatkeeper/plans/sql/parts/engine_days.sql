SELECT engine_id, usage_day,
    sum(coalesce(search_count, 0) + coalesce(answer_count, 0)) AS queries,
    max(seats_purchased) AS purchased, max(seats_claimed) AS claimed
FROM {{usage_rows}}
WHERE engine_id IS NOT NULL AND usage_day IS NOT NULL
GROUP BY ALL
