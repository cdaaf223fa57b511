-- Every distinct session named by a booking request, found or not.
SELECT k.session_id, s.id IS NOT NULL AS found, s.attraction_id, s.start_time, s.available_spots
FROM (SELECT DISTINCT session_id FROM booking_requests) k LEFT JOIN sessions s ON s.id = k.session_id
