-- Bookings, seats and booking time range per user.
SELECT b.user_id, a.username, b.n AS bookings, b.seats, b.first_booking, b.last_booking
FROM (SELECT user_id, count(*)::BIGINT AS n, sum(seats)::BIGINT AS seats,
             min(booking_time) AS first_booking, max(booking_time) AS last_booking
      FROM bookings GROUP BY user_id) b
LEFT JOIN accounts a ON a.id = b.user_id
