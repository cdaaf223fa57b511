-- One row per booking request; retried copies are identical.
SELECT DISTINCT request_id, ts, user_id, session_id, seats FROM booking_requests
