-- Pairs of attractions that at least two accounts both booked.
WITH visited AS (
  SELECT DISTINCT b.user_id, s.attraction_id AS a
  FROM bookings b JOIN sessions s ON s.id = b.session_id
  WHERE b.status IS NULL OR lower(trim(b.status)) <> 'cancelled'
), n AS (SELECT a, count(*) AS accounts FROM visited GROUP BY a)
SELECT x.a AS attraction_a, y.a AS attraction_b, count(*)::BIGINT AS accounts,
       any_value(nx.accounts)::BIGINT AS accounts_a, any_value(ny.accounts)::BIGINT AS accounts_b
FROM visited x JOIN visited y ON x.user_id = y.user_id AND x.a < y.a
JOIN n nx ON nx.a = x.a JOIN n ny ON ny.a = y.a
GROUP BY x.a, y.a HAVING count(*) >= 2
