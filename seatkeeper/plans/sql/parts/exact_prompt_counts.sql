-- What approx_frequent_prompts estimates.
SELECT trim(regexp_replace(lower(prompt), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS text,
    count(*) AS prompts
FROM {{prompt_extract}}
WHERE text <> ''
GROUP BY ALL
