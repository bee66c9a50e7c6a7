SELECT DISTINCT ON (shift_id)
    shift_id, s.enrollment AS old_enrollment,
    coalesce(inscritos_no_turno, s.enrollment) AS enrollment,
    version_id AS source_version_id,
    coalesce(inscritos_no_turno <> s.enrollment, false) AS changed
FROM shifts s LEFT JOIN staging_rows ON turno = name AND inscritos_no_turno >= 0
ORDER BY shift_id, version_id DESC, row_id DESC
