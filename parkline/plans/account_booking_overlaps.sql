-- Pairs of sessions that one account holds bookings in and that overlap in time.
WITH held AS (
  SELECT DISTINCT b.user_id, s.id AS session_id, s.start_time AS t0,
         coalesce(s.end_time, s.start_time + to_minutes(s.duration)) AS t1
  FROM bookings b JOIN sessions s ON s.id = b.session_id
  WHERE b.status IS NULL OR lower(trim(b.status)) <> 'cancelled'
)
SELECT a.user_id, a.session_id AS session_a, b.session_id AS session_b,
       greatest(a.t0, b.t0) AS overlap_start, least(a.t1, b.t1) AS overlap_end
FROM held a JOIN held b ON a.user_id = b.user_id AND a.session_id < b.session_id
WHERE a.t0 < a.t1 AND b.t0 < b.t1 AND a.t0 < b.t1 AND b.t0 < a.t1
