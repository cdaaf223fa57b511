-- Seats held per session by bookings that are not cancelled.
SELECT s.id AS session_id, s.capacity, coalesce(b.n, 0)::BIGINT AS bookings,
       coalesce(b.seats, 0)::BIGINT AS booked_seats,
       CASE WHEN s.capacity > 0 THEN coalesce(b.seats, 0) / s.capacity END AS fill_ratio
FROM sessions s LEFT JOIN (
  SELECT session_id, count(*) AS n, sum(seats) AS seats FROM bookings
  WHERE status IS NULL OR lower(trim(status)) <> 'cancelled' GROUP BY session_id) b
ON b.session_id = s.id
