SELECT row_id, version_id, shift_id, room_id, weekday_id, start_time, end_time, class_date
FROM staged
ANTI JOIN unreadable_versions USING (version_id)
JOIN shifts ON turno = shifts.name
LEFT JOIN class_rooms ON sala_aula = class_rooms.name
LEFT JOIN weekdays ON dia_da_semana = abbreviation
