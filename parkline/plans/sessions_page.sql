-- Page 3 of the schedule: positions 21 to 30 by start time, then id.
SELECT (rn - 20)::INTEGER AS pos, id, attraction_id, start_time, end_time, capacity, available_spots, duration
FROM (SELECT *, row_number() OVER (ORDER BY start_time, id) AS rn FROM sessions)
WHERE rn BETWEEN 21 AND 30
