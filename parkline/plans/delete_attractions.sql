-- Attraction deletes in time order: the first of an existing, unreferenced id deletes it.
WITH d AS (SELECT request_id, ts, attraction_id FROM attraction_forms WHERE action = 'delete'),
first AS (SELECT attraction_id, arg_min(request_id, (ts, request_id)) AS first_id FROM d GROUP BY 1)
SELECT d.request_id, d.attraction_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM attractions a WHERE a.id = d.attraction_id) THEN 'not_found'
       WHEN EXISTS (SELECT 1 FROM sessions s WHERE s.attraction_id = d.attraction_id) THEN 'blocked'
       WHEN d.request_id = f.first_id THEN 'deleted' ELSE 'not_found' END AS outcome
FROM d LEFT JOIN first f ON f.attraction_id = d.attraction_id
