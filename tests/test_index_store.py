"""Stored index, exports, listings and refreshes against reference SQL and
hand-worked cases."""

import contextlib
import datetime as dt
import io
import json
import os
import re
import tempfile

import pytest

from parkline.operators import files as fl
from parkline.operators import index as ix
from parkline.plans import index_jobs
from parkline.sources import files as src
from parkline.sources import index_store as st
from compare import assert_same_rows, spark_rows

SQL_CHECKED = ["build_index_from_files", "clear_index", "dump_index", "index_catalogue",
               "changed_files", "list_directory", "filter_sequence_range", "upsert_postings",
               "upsert_postings_replace", "refresh_index_from_listing", "load_index_json",
               "refreshed_manifest", "refresh_changed_postings", "restore_saved_index"]


def _docs(spark):
    rows = [(1, "High-speed ride, RIDE!"), (2, "wait -- don't<br />stop"), (3, "ÉTÉ «x» $5+a_b"),
            (4, " \t\n "), (5, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_term_lookup_reads_one_bucket(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    st.write_postings(ix.term_frequencies(_docs(spark)), f"{folder}/postings")
    found = st.lookup_term(spark, f"{folder}/postings", "ride")
    assert spark_rows(found) == [(1, 2)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", plan.getvalue())
    assert st.lookup_term(spark, f"{folder}/postings", "Ride").count() == 0


def test_json_and_dump_forms(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    postings = ix.term_frequencies(_docs(spark))
    lines = dict(spark_rows(st.json_lines(postings)))
    assert json.loads(lines["ride"]) == {"ride": [{"docId": 1, "freq": 2}]}
    assert json.loads(lines[""]) == {"": [{"docId": 2, "freq": 1}]}
    st.save_json(postings, f"{folder}/json")
    assert_same_rows(spark_rows(st.load_json(spark, f"{folder}/json")), spark_rows(postings))
    dump = dict(spark_rows(st.dump_lines(postings)))
    assert dump["ride"] == "ride: (doc 1, freq 2) " and dump[""] == ": (doc 2, freq 1) "


def test_dump_lines_are_made_once_and_in_term_order(spark, tmp_path):
    rows = [("b", 2, 1), ("é", 1, 1), ("b", -1, None), (None, 1, 1), ("", 3, 2), ("a", 1, 1)]
    postings = spark.createDataFrame(rows, "term string, doc_id long, freq long")
    lines = st.dump_lines(postings)
    assert spark_rows(lines) == [(None, None), ("", ": (doc 3, freq 2) "), ("a", "a: (doc 1, freq 1) "),
                                 ("b", "b: (doc -1, freq null) (doc 2, freq 1) "), ("é", "é: (doc 1, freq 1) ")]
    st.write_dump(postings, str(tmp_path / "dump"))
    written = "".join(part.read_text() for part in sorted((tmp_path / "dump").glob("part-*")))
    assert written.split("\n") == [line or "" for _, line in spark_rows(lines)] + [""]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        lines.explain()
    # What stands below a distributed sort runs twice.
    assert plan.getvalue().index("format_string") < plan.getvalue().index("Sort [")


def test_load_indented_document_and_null(spark):
    folder = tempfile.mkdtemp(prefix="import-")
    with open(os.path.join(folder, "index.json"), "w") as f:
        json.dump({"ride": [{"docId": -9, "freq": 2}, {"docId": -4, "freq": 1}], "": [{"docId": 3, "freq": 1}]},
                  f, indent=4)
    got = spark_rows(st.load_json(spark, folder, form="document"))
    assert_same_rows(got, [("ride", -9, 2), ("ride", -4, 1), ("", 3, 1)])
    empty = tempfile.mkdtemp(prefix="import-")
    with open(os.path.join(empty, "index.json"), "w") as f:
        f.write("null")
    assert st.load_json(spark, empty, form="document").count() == 0
    with pytest.raises(Exception):
        st.load_json(spark, os.path.join(empty, "absent")).count()


def test_merge_and_replace_hand_worked(spark):
    old = ix.term_frequencies(_docs(spark))
    new = ix.term_frequencies(spark.createDataFrame([(1, "slow ride")], "doc_id bigint, text string"))
    merged = {(t, f) for t, d, f in spark_rows(fl.upsert_merge(old, new)) if d == 1}
    assert merged == {("highspeed", 1), ("ride", 1), ("slow", 1)}
    replaced = {(t, f) for t, d, f in spark_rows(fl.upsert_replace(old, new, new.select("doc_id"))) if d == 1}
    assert replaced == {("ride", 1), ("slow", 1)}
    twice = fl.upsert_merge(fl.upsert_merge(old, new), new)
    assert_same_rows(spark_rows(twice), spark_rows(fl.upsert_merge(old, new)))


def test_changed_files_hand_worked(spark):
    def t(s):
        return dt.datetime(2026, 1, 1, 0, 0, s)
    schema = "path string, mtime timestamp"
    manifest = spark.createDataFrame([("a", t(1)), ("b", t(5)), ("c", t(1)), ("d", t(1))], schema)
    listing = spark.createDataFrame([("a", t(2)), ("b", t(4)), ("c", t(1)), ("e", t(1))], schema)
    got = {p: s for p, s, _o, _n in spark_rows(fl.changed_files(manifest, listing))}
    assert got == {"a": "modified", "b": "modified", "c": "unchanged", "d": "missing", "e": "new"}


def test_sequence_range_hand_worked(spark):
    names = ["4000_1.txt", "4249_9.txt", "4100x_2.txt", "3999_1.txt", "4250_1.txt", "4100.txt", "x_1.txt"]
    files = spark.createDataFrame([(f"/d/{n}",) for n in names], "path string")
    got = sorted(p for p, _f, _n in spark_rows(fl.filter_sequence_range(files)))
    assert got == ["/d/4000_1.txt", "/d/4100x_2.txt", "/d/4249_9.txt"]
    capped = fl.filter_sequence_range(files, 4000, 4002)
    assert [p for p, _f, _n in spark_rows(capped)] == ["/d/4000_1.txt"]


def test_reading_a_real_folder(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(os.path.join(root, "pos"))
    with open(os.path.join(root, "pos", "1_7.txt"), "w") as f:
        f.write("Great ride")
    with open(os.path.join(root, "pos", "2_3.txt"), "wb") as f:
        f.write(b"bad \xff byte")
    got = dict((os.path.basename(p), t) for p, _m, t in spark_rows(src.read_text_files(spark, root)))
    assert got["1_7.txt"] == "Great ride" and got["2_3.txt"] == "bad � byte"
    assert src.list_files(spark, root).count() == 2


def test_saved_json_lines_round_trip_exactly(spark, sf_dir):
    lines = index_jobs.save_index_json(spark, sf_dir).collect()
    got = []
    for term, line in lines:
        assert "\n" not in line
        obj = json.loads(line)
        assert list(obj) == [term]
        ids = [p["docId"] for p in obj[term]]
        assert ids == sorted(ids) and len(set(ids)) == len(ids)
        got += [(term, p["docId"], p["freq"]) for p in obj[term]]
    expected = ix.term_frequencies(ix.corpus_documents(spark.read.parquet(f"{sf_dir}/corpus_files.parquet")))
    assert_same_rows(got, spark_rows(expected))
