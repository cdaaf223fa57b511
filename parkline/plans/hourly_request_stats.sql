-- The request summary per hour of the call time.
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE answered)::BIGINT AS answered,
       count(*) FILTER (WHERE latency_s > 2)::BIGINT AS slow, avg(latency_s) AS mean_latency_s
FROM request_log GROUP BY 1
