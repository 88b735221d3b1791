-- Timed bronze rows with their store's city and the time on its clock, or on UTC's.
SELECT bronze.*, city, stores.store_id IS NOT NULL AS is_listed,
       (event_ts AT TIME ZONE 'UTC') AT TIME ZONE coalesce(zones.name, 'UTC') AS local_ts
FROM {{bronze}} bronze
LEFT JOIN stores ON stores.store_id = bronze.store_id
LEFT JOIN pg_timezone_names() zones ON zones.name = stores.time_zone
WHERE event_ts IS NOT NULL
