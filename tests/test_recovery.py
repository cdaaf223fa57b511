"""Restarts of registered streams, and damaged or unusual input that must not be dropped in silence."""

import pytest
from pyspark.sql import functions as F

from parkline.functions.parse import parse_page
from parkline.operators.catalog import iso_time, minute_time
from parkline.operators.files import parent_folder
from parkline.sources.index_store import load_json


def test_damaged_index_line_fails(spark, tmp_path):
    # The second line is cut off on purpose.
    (tmp_path / "index.json").write_text('{"a":[{"docId":1,"freq":2}]}\n{"b":[{"docId":1,"fr\n')
    with pytest.raises(Exception, match="not a JSON object"):
        load_json(spark, str(tmp_path)).collect()


def test_folder_with_a_line_break(spark):
    rows = spark.createDataFrame([("/a\nb/c",), ("c",), ("/c",), (None,)], "path string")
    assert [r[0] for r in rows.select(parent_folder("path")).collect()] == ["/a\nb", "", "", None]


def test_times_are_written_as_stored_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2026-03-08 02:30:01.5'")
        assert [tuple(r) for r in times.orderBy("t").select(minute_time("t"), iso_time(F.col("t"))).collect()] == [
            ("2026-03-08 02:30", "2026-03-08T02:30:00"), ("2026-03-08 02:30", "2026-03-08T02:30:01.500000")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_page_numbers_of_any_length():
    assert [parse_page(t) for t in ("9" * 5000, "-" + "9" * 5000, "0", "+007", "x")] == [10**18, 1, 1, 7, 1]
