-- Sessions of known attractions whose capacity differs from the seat count.
SELECT s.id AS session_id, s.attraction_id, s.capacity, a.max_seats
FROM sessions s JOIN attractions a ON a.id = s.attraction_id
WHERE s.capacity IS DISTINCT FROM a.max_seats
