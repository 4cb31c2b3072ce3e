-- The stream's records, with one U+FFFD for each stray byte or cut-off sequence of a payload.
SELECT * EXCLUDE (payload, repaired), decode(unhex(repaired)) AS payload,
       repaired = hex(payload) AS is_utf8
FROM (
    SELECT *, array_to_string([
        CASE
            WHEN piece[1] < '8'
                OR (piece[1], len(piece)) IN (('C', 4), ('D', 4), ('E', 6), ('F', 8))
            THEN piece ELSE 'EFBFBD'
        END
        FOR piece IN regexp_extract_all(
            hex(payload),
            '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'
        )
    ], '') AS repaired
    FROM device_stream
)
