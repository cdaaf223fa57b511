-- Sessions of known attractions with the attraction's name.
SELECT s.id, s.attraction_id, a.name AS attraction_name, s.start_time, s.end_time, s.capacity,
       s.available_spots, s.duration
FROM sessions s JOIN attractions a ON a.id = s.attraction_id
