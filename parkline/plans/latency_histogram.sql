-- Thirty equal-width bins over the measured latencies, the last one closed.
WITH x AS (SELECT latency_s AS v FROM request_log WHERE latency_s IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             count(*) AS n FROM x),
b AS (SELECT range::INTEGER AS bin FROM range(1, 31)),
c AS (SELECT least(floor((v - lo) / ((hi - lo) / 30))::INTEGER + 1, 30) AS bin, count(*) AS k
      FROM x, r GROUP BY 1)
SELECT b.bin, lo + (b.bin - 1) * (hi - lo) / 30 AS lower, lo + b.bin * (hi - lo) / 30 AS upper,
       coalesce(c.k, 0)::BIGINT AS count
FROM b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin WHERE r.n > 0
