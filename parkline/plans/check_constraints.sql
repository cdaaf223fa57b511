-- Every broken key, not-null, unique, length or reference rule of the catalogue tables.
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, id AS row_id, 'duplicate_key' AS rule, 'id' AS column_name FROM accounts GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'attractions', id, 'duplicate_key', 'id' FROM attractions GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'sessions', id, 'duplicate_key', 'id' FROM sessions GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'bookings', id, 'duplicate_key', 'id' FROM bookings GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'accounts', id, 'not_null', 'username' FROM accounts WHERE username IS NULL
  UNION ALL SELECT 'accounts', id, 'not_null', 'email' FROM accounts WHERE email IS NULL
  UNION ALL SELECT 'attractions', id, 'not_null', 'name' FROM attractions WHERE name IS NULL
  UNION ALL SELECT 'attractions', id, 'not_null', 'max_seats' FROM attractions WHERE max_seats IS NULL
  UNION ALL SELECT 'sessions', id, 'not_null', 'attraction_id' FROM sessions WHERE attraction_id IS NULL
  UNION ALL SELECT 'sessions', id, 'not_null', 'start_time' FROM sessions WHERE start_time IS NULL
  UNION ALL SELECT 'sessions', id, 'not_null', 'capacity' FROM sessions WHERE capacity IS NULL
  UNION ALL SELECT 'sessions', id, 'not_null', 'available_spots' FROM sessions WHERE available_spots IS NULL
  UNION ALL SELECT 'sessions', id, 'not_null', 'duration' FROM sessions WHERE duration IS NULL
  UNION ALL SELECT 'bookings', id, 'not_null', 'user_id' FROM bookings WHERE user_id IS NULL
  UNION ALL SELECT 'bookings', id, 'not_null', 'session_id' FROM bookings WHERE session_id IS NULL
  UNION ALL SELECT 'bookings', id, 'not_null', 'booking_time' FROM bookings WHERE booking_time IS NULL
  UNION ALL SELECT 'bookings', id, 'not_null', 'seats' FROM bookings WHERE seats IS NULL
  UNION ALL SELECT 'accounts', id, 'unique', 'username' FROM accounts
    WHERE username IN (SELECT username FROM accounts GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'accounts', id, 'too_long', 'username' FROM accounts WHERE length(username) > 50
  UNION ALL SELECT 'accounts', id, 'too_long', 'email' FROM accounts WHERE length(email) > 100
  UNION ALL SELECT 'accounts', id, 'too_long', 'role' FROM accounts WHERE length(role) > 50
  UNION ALL SELECT 'attractions', id, 'too_long', 'name' FROM attractions WHERE length(name) > 100
  UNION ALL SELECT 'attractions', id, 'too_long', 'description' FROM attractions WHERE length(description) > 255
  UNION ALL SELECT 'bookings', id, 'too_long', 'status' FROM bookings WHERE length(status) > 20
  UNION ALL SELECT 'sessions', id, 'missing_reference', 'attraction_id' FROM sessions
    WHERE attraction_id IS NOT NULL AND attraction_id NOT IN (SELECT id FROM attractions)
  UNION ALL SELECT 'bookings', id, 'missing_reference', 'session_id' FROM bookings
    WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM sessions)
)
