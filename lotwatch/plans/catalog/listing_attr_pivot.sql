WITH attrs AS (
    SELECT *, coalesce(lower(param_value) = 'yes', false) AS yes,
           count(DISTINCT lower(param_value)) OVER (PARTITION BY listing_id, service_key_id)
               AS n_values
    FROM listing_attrs
)
SELECT listing_id,
       bool_or(yes) FILTER (service_key_id = 38) AS optimistic,
       bool_or(yes) FILTER (service_key_id = 11) AS covered,
       bool_or(yes) FILTER (service_key_id = 12) AS valet,
       bool_or(yes) FILTER (service_key_id = 39) AS charger,
       min(try_cast(param_value AS INT))
           FILTER (service_key_id = 17 AND regexp_full_match(param_value, '[0-9]{1,9}'))
           AS shuttle_minutes,
       count(DISTINCT service_key_id) FILTER (n_values > 1) AS n_conflicts
FROM attrs GROUP BY ALL
