"""Request-log statistics against reference SQL, exact counts and made-up logs."""

import datetime as dt

import pytest

from parkline.operators import request_log as rl
from parkline.plans import reference_sql, request_log
from compare import assert_matches_sql, assert_same_rows, spark_rows

SQL_CHECKED = ["request_summary", "hourly_request_stats", "latency_histogram"]
LOG_SCHEMA = "request_id bigint, ts timestamp_ntz, query string, latency_s double, answered boolean"


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    assert_matches_sql(getattr(request_log, name)(spark, sf_dir), duck, reference_sql(name))


def _log(spark, latencies):
    t0 = dt.datetime(2026, 3, 1, 10, 59, 59)
    rows = [(i, t0 + dt.timedelta(seconds=i), "a b", v, v is not None) for i, v in enumerate(latencies)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_summary_counts_failures_only_in_total(spark):
    got = spark_rows(rl.request_summary(_log(spark, [1.0, None, 2.0, 3.0])))
    assert got == [(4, 3, 2.0, 1)]


def test_hourly_stats_split_at_the_hour(spark):
    got = spark_rows(rl.hourly_request_stats(_log(spark, [1.0, None, 2.5])))
    assert_same_rows(got, [(dt.datetime(2026, 3, 1, 10), 1, 1, 0, 1.0),
                           (dt.datetime(2026, 3, 1, 11), 2, 1, 1, 2.5)])


def test_histogram_of_equal_latencies_is_widened(spark):
    got = sorted(spark_rows(rl.latency_histogram(_log(spark, [2.0, 2.0, None]))))
    assert len(got) == 30
    assert got[0][1] == pytest.approx(1.5) and got[-1][2] == pytest.approx(2.5)
    assert sum(r[3] for r in got) == 2


def test_histogram_last_bin_is_closed_and_empty_log_has_no_bins(spark):
    got = spark_rows(rl.latency_histogram(_log(spark, [0.0, 3.0, 30.0])))
    counts = {r[0]: r[3] for r in got}
    assert counts[1] == 1 and counts[4] == 1 and counts[30] == 1 and sum(counts.values()) == 3
    assert rl.latency_histogram(_log(spark, [None, None])).count() == 0


def test_quantiles_are_measured_values_within_one_percent_of_rank(spark, sf_dir, duck):
    values = sorted(v for (v,) in duck.sql(
        "SELECT latency_s FROM request_log WHERE latency_s IS NOT NULL").fetchall())
    n = len(values)
    for q, v in request_log.latency_quantiles_approx(spark, sf_dir).collect():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_quantiles_of_no_latencies_are_null(spark):
    got = spark_rows(rl.latency_quantiles(_log(spark, [None])))
    assert [r[0] for r in got] == [0.5, 0.9, 0.95, 0.99] and all(r[1] is None for r in got)


def test_distinct_terms_within_five_percent(spark, sf_dir, duck):
    exact = duck.sql("""
        SELECT count(DISTINCT translate(regexp_replace(w, '[[:punct:]]', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        FROM (SELECT unnest(regexp_extract_all(query, '[^ \t\n\x0B\f\r]+')) AS w FROM request_log)
    """).fetchall()[0][0]
    rows = duck.sql("SELECT count(*) FROM request_log").fetchall()[0][0]
    ((terms, queries),) = spark_rows(request_log.distinct_query_terms_approx(spark, sf_dir))
    assert queries == rows and abs(terms - exact) <= 0.05 * exact
