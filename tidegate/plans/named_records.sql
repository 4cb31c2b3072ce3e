-- The stream's records that get stored: those with a name, and the sentinel for unreadable ones.
SELECT make_timestamp(epoch_us(arrived_at)) AS arrival,
       if(members IS NULL, 'error', members['deviceId'] ->> '$') AS deviceId,
       if(members IS NULL, 'error', members['name'] ->> '$') AS name
FROM stream_objects
WHERE name IS NOT NULL
