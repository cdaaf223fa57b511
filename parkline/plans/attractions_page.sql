-- Page 2 of the attraction list: positions 7 to 12 by id.
SELECT (rn - 6)::INTEGER AS pos, id, name, description, availability, max_seats FROM (
  SELECT *, row_number() OVER (ORDER BY id) AS rn FROM attractions) WHERE rn BETWEEN 7 AND 12
