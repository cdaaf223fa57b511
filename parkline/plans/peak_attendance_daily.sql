-- Per opening day, the most seats in use at a moment. Attendance only rises at a session's start, so
-- midnight and the starts of the day are the moments to compare.
WITH seats AS (
  SELECT session_id, sum(seats) AS seats FROM bookings
  WHERE status IS NULL OR lower(trim(status)) <> 'cancelled' GROUP BY 1
), running AS (
  SELECT start_time AS t0, coalesce(end_time, start_time + to_minutes(duration)) AS t1, seats.seats
  FROM sessions JOIN seats ON seats.session_id = sessions.id
), days AS (SELECT DISTINCT start_time::DATE AS day FROM sessions),
moments AS (
  SELECT day, day::TIMESTAMP AS t FROM days
  UNION SELECT t0::DATE, t0 FROM running WHERE t0 < t1
), attendance AS (
  SELECT m.day, m.t, coalesce(sum(r.seats), 0)::BIGINT AS n
  FROM moments m LEFT JOIN running r ON r.t0 <= m.t AND m.t < r.t1 GROUP BY ALL
)
SELECT day, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_time FROM attendance GROUP BY day
