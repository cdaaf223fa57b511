-- Schedule page and row of every session, ten per page.
SELECT id, ((rn - 1) // 10 + 1)::INTEGER AS page, ((rn - 1) % 10 + 1)::INTEGER AS "row"
FROM (SELECT id, row_number() OVER (ORDER BY start_time, id) AS rn FROM sessions)
