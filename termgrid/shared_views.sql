WITH RECURSIVE
formats AS (
    SELECT
        '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?' AS time_format,
        '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]' AS strict_time_format,
        '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}' AS date_format
),

-- Every text in the tables that is a time or a date, with its value.
times AS (
    SELECT
        text,
        regexp_full_match(text, strict_time_format) AS is_strict,
        try_cast(text AS TIME)::VARCHAR AS padded,
        epoch(try_cast(text AS TIME))::INTEGER AS seconds
    FROM formats, (
        SELECT unnest([inicio, fim]) AS text FROM staging_rows
        UNION SELECT unnest([inicio, fim]) FROM batch_rows
        UNION SELECT unnest([start_time, end_time]) FROM schedules
    )
    WHERE regexp_full_match(text, time_format)
),
dates AS (
    SELECT dia, try_strptime(dia, '%d/%m/%Y')::DATE AS class_date
    FROM formats, (SELECT dia FROM staging_rows UNION SELECT dia FROM batch_rows)
    WHERE regexp_full_match(dia, date_format) AND dia NOT LIKE '%0000'
),

-- Staged rows with the values of their times and date, and the items of their lists.
staged AS (
    SELECT r.*, s.padded AS start_time, e.padded AS end_time, d.class_date
    FROM staging_rows r
    LEFT JOIN times s ON s.text = r.inicio
    LEFT JOIN times e ON e.text = r.fim
    LEFT JOIN dates d ON d.dia = r.dia
),
unreadable_versions AS (
    SELECT DISTINCT version_id
    FROM staged
    WHERE (inicio IS NOT NULL AND start_time IS NULL)
        OR (fim IS NOT NULL AND end_time IS NULL)
        OR (dia <> '' AND class_date IS NULL)
),
list_items AS (
    SELECT
        source, row_id, feature_type,
        trim(piece, ' ') AS item,
        regexp_replace(
            piece, '^[\t\n\v\f\r\x{FEFF}\p{Z}]+|[\t\n\v\f\r\x{FEFF}\p{Z}]+$', '', 'g'
        ) AS clean_item
    FROM (
        SELECT source, row_id, feature_type, unnest(string_split(listed, ',')) AS piece
        FROM (
            SELECT 'staged', row_id, 'requested', caracteristicas_pedidas FROM staging_rows
            UNION SELECT 'staged', row_id, 'real', caracteristicas_reais FROM staging_rows
            UNION SELECT 'batch', row_id, 'requested', caracteristicas_pedidas FROM batch_rows
            UNION SELECT 'batch', row_id, 'real', caracteristicas_reais FROM batch_rows
        ) lists (source, row_id, feature_type, listed)
        WHERE listed <> ''
    )
),
staged_items AS (SELECT * FROM list_items WHERE source = 'staged'),
batch_items AS (
    SELECT DISTINCT row_id, feature_type, clean_item AS item FROM list_items WHERE source = 'batch'
),

-- Batch rows, each once, with their typed values and the reason to reject them.
leading_integers AS (
    SELECT text, try_cast(
        regexp_extract(text, '^[\t\n\v\f\r\x{FEFF}\p{Z}]*([+-]?[0-9]+)', 1) AS INTEGER
    ) AS number
    FROM (SELECT inscritos_no_turno AS text FROM batch_rows UNION SELECT lotacao FROM batch_rows)
),
batched AS (
    SELECT
        r.*,
        coalesce(students.number, 0) AS enrollment,
        CASE WHEN sala_aula NOT IN ('', 'Não necessita de sala') THEN sala_aula END AS room_name,
        CASE WHEN room_name IS NOT NULL THEN nullif(seats.number, 0) END AS capacity,
        s.padded AS start_time, e.padded AS end_time, s.seconds AS starts, e.seconds AS ends,
        d.class_date,
        CASE
            WHEN (curso || unidade_execucao || turno || turma || dia_da_semana || r.dia) IS NULL
                THEN 'missing_field'
            WHEN s.padded IS NULL THEN 'start_time'
            WHEN e.padded IS NULL THEN 'end_time'
            WHEN d.class_date IS NULL THEN 'date'
        END AS reason
    FROM (SELECT DISTINCT * FROM batch_rows) r
    LEFT JOIN times s ON s.text = r.inicio AND s.is_strict
    LEFT JOIN times e ON e.text = r.fim AND e.is_strict
    LEFT JOIN dates d ON d.dia = r.dia
    LEFT JOIN leading_integers students ON students.text = r.inscritos_no_turno
    LEFT JOIN leading_integers seats ON seats.text = r.lotacao
),

-- The stored row that a name resolves to in the row-wise load.
first_shifts AS (SELECT DISTINCT ON (name) * FROM shifts ORDER BY name, shift_id),
first_rooms AS (SELECT DISTINCT ON (name) * FROM class_rooms ORDER BY name, room_id),
first_weekdays AS (
    SELECT DISTINCT ON (abbreviation) * FROM weekdays ORDER BY abbreviation, weekday_id
),

-- Stored classes with their names, the verdicts of the quality rules, and their issues.
links AS (SELECT DISTINCT schedule_id, feature_id, feature_type FROM schedule_features),
unmet_requests AS (
    SELECT schedule_id, feature_id FROM links WHERE feature_type = 'requested'
    EXCEPT
    SELECT schedule_id, feature_id FROM links WHERE feature_type = 'real'
),
named_shifts AS (
    SELECT
        sh.shift_id, sh.name AS shift_name, sh.enrollment, su.subject_id, su.name AS subject_name,
        su.program_id, p.name AS program_name, g.name AS class_group_name
    FROM shifts sh
    LEFT JOIN subjects su ON su.subject_id = sh.subject_id
    LEFT JOIN academic_programs p ON p.program_id = su.program_id
    LEFT JOIN class_groups g ON g.class_group_id = sh.class_group_id
),
classes AS (
    SELECT
        s.*, sh.* EXCLUDE (shift_id),
        r.room_id AS stored_room_id, r.name AS room_name, r.capacity,
        w.name AS weekday_name, w.abbreviation,
        b.seconds AS starts, e.seconds AS ends,
        coalesce(sh.enrollment > r.capacity, false) AS overcrowded,
        s.schedule_id IN (SELECT schedule_id FROM unmet_requests) AS inadequate,
        coalesce(w.name = 'Sábado' AND b.padded = '08:00:00', false) AS unwanted
    FROM schedules s
    LEFT JOIN named_shifts sh ON sh.shift_id = s.shift_id
    LEFT JOIN class_rooms r ON r.room_id = s.room_id
    LEFT JOIN weekdays w ON w.weekday_id = s.weekday_id
    LEFT JOIN times b ON b.text = s.start_time
    LEFT JOIN times e ON e.text = s.end_time
),
issues (schedule_id, version_id, issue_type, description) AS (
    SELECT schedule_id, version_id, 'sobrelotação',
        format('Turno com {} alunos excede a capacidade da sala ({})', enrollment, capacity)
    FROM classes WHERE overcrowded
    UNION ALL
    SELECT schedule_id, version_id, 'desadequado', 'Aula em sala desadequada'
    FROM classes WHERE inadequate
    UNION ALL
    SELECT schedule_id, version_id, 'horário indesejado', 'Aula às 8h00 da manhã no sábado'
    FROM classes WHERE unwanted
),
processed_versions AS (SELECT version_id FROM schedule_versions WHERE status = 'processed'),
processed AS (SELECT * FROM classes JOIN processed_versions USING (version_id)),
timed AS (SELECT * FROM processed WHERE class_date IS NOT NULL AND ends > starts),
current_classes AS (
    SELECT * FROM processed QUALIFY version_id = max(version_id) OVER (PARTITION BY shift_id)
),

-- The student groups inside class groups, and the timed classes that each attends.
group_members AS (
    SELECT DISTINCT class_group_id, trim(piece, ' ') AS member_group
    FROM (SELECT class_group_id, unnest(string_split(name, ',')) AS piece FROM class_groups)
    WHERE trim(piece, ' ') <> ''
),
attended AS (
    SELECT t.*, m.member_group
    FROM timed t JOIN shifts USING (shift_id) JOIN group_members m USING (class_group_id)
)
