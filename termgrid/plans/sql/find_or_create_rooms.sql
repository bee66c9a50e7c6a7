SELECT DISTINCT ON (room_name)
    room_name AS name, room_id AS stored_room_id, row_id AS first_row_id,
    if(room_id IS NULL, batched.capacity, found.capacity) AS capacity
FROM batched LEFT JOIN first_rooms found ON found.name = room_name
WHERE room_name IS NOT NULL
ORDER BY room_name, row_id
