-- A device ends up under the shortest beginning of its id whose bucket is not oversized.
WITH devices AS (
    SELECT name, coalesce(deviceId, '') AS id, count(*) AS n FROM named_records GROUP BY ALL
), beginnings AS (
    SELECT *, substr(id, 1, unnest(range(length(id) + 1))) AS beginning FROM devices
), judged AS (
    SELECT *, count(*) OVER bucket > 1
              AND sum(n) OVER bucket * 50 > (SELECT count(*) FROM named_records) AS is_oversized
    FROM beginnings
    WINDOW bucket AS (PARTITION BY name, beginning)
), placed AS (
    SELECT name, id, n, coalesce(min(beginning) FILTER (NOT is_oversized), id) AS id_start
    FROM judged
    GROUP BY name, id, n
)
SELECT name, id_start, sum(n)::BIGINT AS n_rows, count(*) AS n_devices
FROM placed
GROUP BY ALL
