-- Whole-log totals: every call, answered calls, mean of measured latencies, calls over 2 s.
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE answered)::BIGINT AS answered,
       avg(latency_s) AS mean_latency_s, count(*) FILTER (WHERE latency_s > 2)::BIGINT AS slow
FROM request_log
