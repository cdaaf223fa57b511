-- Bookings and seats per attraction and day of the session start.
SELECT s.attraction_id, CAST(s.start_time AS DATE) AS day, count(*)::BIGINT AS bookings,
       sum(b.seats)::BIGINT AS seats
FROM bookings b JOIN sessions s ON s.id = b.session_id GROUP BY ALL
