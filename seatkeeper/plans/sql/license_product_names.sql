WITH configs AS (
    SELECT license_config, split_part(license_config, '/', -1) AS segment, count(*) AS license_rows
    FROM user_licenses
    WHERE license_config <> ''
    GROUP BY ALL
)
SELECT license_config,
    CASE WHEN tier.display_name IS NOT NULL THEN tier.display_name
        WHEN segment = '' THEN 'Assist Enterprise'
        WHEN sku.display_name IS NOT NULL THEN sku.display_name
        ELSE array_to_string([upper(run[1]) || lower(run[2:]) FOR run
            IN regexp_extract_all(translate(segment, '-_', '  '), '\pL+|\PL+')], '')
    END AS license_type,
    CASE WHEN tier.display_name IS NOT NULL THEN 'tier'
        WHEN segment = '' THEN 'default'
        WHEN sku.display_name IS NOT NULL THEN 'sku'
        ELSE 'segment' END AS resolved_by,
    license_rows
FROM configs
LEFT JOIN license_configs USING (license_config)
LEFT JOIN product_names tier ON tier.key_kind = 'tier' AND tier.lookup_key = subscription_tier
LEFT JOIN product_names sku ON sku.key_kind = 'sku' AND sku.lookup_key
    = regexp_replace(lower(segment), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
