-- The lines of a text that holds each payload of the stream and a line feed.
SELECT unnest(list_slice(regexp_split_to_array(payload || chr(10), '\r\n|\r|\n'), 1, -2)) AS payload
FROM stream_text
