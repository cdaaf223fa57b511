-- Status of every distinct booking request: seats must be ASCII digits worth at least 1,
-- then the session must exist.
WITH r AS (SELECT DISTINCT request_id, session_id, seats FROM booking_requests)
SELECT r.request_id, r.session_id,
       CASE WHEN NOT coalesce(regexp_full_match(r.seats, '0*[1-9][0-9]*'), false) THEN 'invalid_seats'
            WHEN s.id IS NULL THEN 'unknown_session' ELSE 'valid' END AS status,
       CASE WHEN coalesce(regexp_full_match(r.seats, '0*[1-9][0-9]*'), false) AND s.id IS NOT NULL
            THEN TRY_CAST(r.seats AS BIGINT) END AS seats_value
FROM r LEFT JOIN sessions s ON s.id = r.session_id
