-- Session deletes in time order: the first of an existing id no booking names deletes it.
WITH d AS (SELECT request_id, ts, session_id FROM session_forms WHERE action = 'delete'),
first AS (SELECT session_id, arg_min(request_id, (ts, request_id)) AS first_id FROM d GROUP BY 1)
SELECT d.request_id, d.session_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM sessions s WHERE s.id = d.session_id) THEN 'not_found'
       WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.session_id = d.session_id) THEN 'blocked'
       WHEN d.request_id = f.first_id THEN 'deleted' ELSE 'not_found' END AS outcome
FROM d LEFT JOIN first f ON f.session_id = d.session_id
