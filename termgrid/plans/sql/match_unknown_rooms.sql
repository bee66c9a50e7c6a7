WITH spellings AS (
    SELECT
        name,
        regexp_replace(lower(nfc_normalize(name)), '[\t\n\v\f\r\x{FEFF}\p{Z}]', '', 'g') AS plain
    FROM (SELECT name FROM class_rooms UNION SELECT sala_aula FROM staging_rows)
),
strangers AS (
    SELECT name AS sala_aula, plain FROM spellings ANTI JOIN class_rooms USING (name)
    WHERE name NOT IN ('', 'Não necessita de sala')
),
-- The built-in distance counts bytes, so it only narrows the search. Two names are one edit apart
-- if they agree before some position and on what follows it in the longer one.
closest AS (
    SELECT sala_aula, room_id, name, (a <> b)::INTEGER AS distance
    FROM (
        SELECT sala_aula, room_id, name, s.plain AS a, r.plain AS b,
            greatest(length(a), length(b)) AS longer
        FROM strangers s, (SELECT * FROM class_rooms JOIN spellings USING (name)) r
        WHERE levenshtein(s.plain, r.plain) <= 4 AND abs(length(s.plain) - length(r.plain)) <= 1
    )
    WHERE a = b OR list_bool_or([
        left(a, n) = left(b, n) AND right(a, longer - n - 1) = right(b, longer - n - 1)
        FOR n IN range(longer)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY sala_aula)
)
SELECT
    sala_aula, min(room_id) AS room_id, arg_min(name, room_id) AS room_name,
    min(distance) AS distance, count(room_id) AS tied_rooms
FROM strangers LEFT JOIN closest USING (sala_aula)
GROUP BY sala_aula
