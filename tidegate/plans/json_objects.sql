-- Each payload with the `members` of the standard JSON object that it begins with, or null.
WITH leading_text AS (
    SELECT *, regexp_extract(
        payload,
        '^[ \t\r\n]*' || repeat('\{(?:"(?:[^"\\]|\\.)*"|[^"{}]|', 8) || ' ' || repeat(')*\}', 8)
    ) AS candidate
    FROM payloads
), checked AS (
    SELECT * EXCLUDE (candidate), CASE
        WHEN json_valid(candidate) AND NOT regexp_matches(
            regexp_replace(candidate, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN candidate
    END AS document
    FROM leading_text
), listed AS (
    SELECT *, json_keys(document) AS names, json_extract(document, '$.*') AS contents FROM checked
)
SELECT * EXCLUDE (document, names, contents), map_from_entries([
    (name, contents[len(names) + 1 - list_position(list_reverse(names), name)]::VARCHAR)
    FOR name IN list_distinct(names)
]) AS members
FROM listed
