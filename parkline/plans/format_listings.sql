-- Display fields of the public session listing.
SELECT s.id, a.name AS attraction_name, strftime(s.start_time, '%Y-%m-%d %H:%M') AS start_text,
       strftime(s.end_time, '%Y-%m-%d %H:%M') AS end_text,
       CASE WHEN a.availability THEN 'Available' ELSE 'Not Available' END AS label,
       s.available_spots > 0 AS bookable
FROM sessions s JOIN attractions a ON a.id = s.attraction_id
