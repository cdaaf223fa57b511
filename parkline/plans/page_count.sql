-- Rows and pages of the two listings.
SELECT 'attractions' AS listing, count(*)::BIGINT AS rows, 6 AS per_page,
       ceil(count(*) / 6)::BIGINT AS pages FROM attractions
UNION ALL
SELECT 'sessions', count(*)::BIGINT, 10, ceil(count(*) / 10)::BIGINT FROM sessions
