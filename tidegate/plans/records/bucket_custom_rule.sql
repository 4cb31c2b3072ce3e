SELECT 'day=' || strftime(arrival, '%Y-%m-%d') || '/initial='
       || if(regexp_matches(deviceId, '^[A-Za-z0-9]'), lower(deviceId[1]), 'other') AS bucket,
       deviceId, name
FROM named_records
