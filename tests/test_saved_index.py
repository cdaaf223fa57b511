"""Saving, loading and restoring an index, and reading real folders."""

import contextlib
import io
import os

import pytest

from parkline.plans import index_jobs
from parkline.sources import files
from parkline.sources import index_store as st
from compare import spark_rows

LONG = "x" * 60_000


def _index(spark, *rows):
    return spark.createDataFrame(rows, "term string, doc_id long, freq long")


def test_terms_of_any_length_and_kind_survive(spark, tmp_path):
    rows = [(LONG, 1, 2), ("", 2, 1), ('a"b\\c[1]', -3, 1), ("é\x01 ", 4, 7), ("ride", 1, 1), ("ride", 2, 5)]
    export = st.export_json(_index(spark, *rows), str(tmp_path))
    assert sorted(spark_rows(st.load_json(spark, export))) == sorted(rows)


def test_loading_parses_each_posting_list_once(spark, tmp_path):
    (tmp_path / "index.json").write_text('{"none":[]}\n\nnull\n{"a":[{"docId":1,"freq":2},{"docId":-3,"freq":1}],"b":[]}\n')
    loaded = st.load_json(spark, str(tmp_path))
    assert sorted(spark_rows(loaded)) == [("a", -3, 1), ("a", 1, 2)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        loaded.explain("formatted")
    assert plan.getvalue().count("from_json(ArrayType") == 1


@pytest.mark.parametrize("line", ['{"a":[{"docId":1,"freq":2}]', '{"a":[{"docId":1}]}', '{"a":[{"docId":1,"freq":2}]} x', '{"a":[{"docId":1,"fr', "a"])
def test_a_damaged_export_leaves_the_index(spark, tmp_path, line):
    root, export = str(tmp_path / "index"), tmp_path / "export"
    st.publish_index(spark, root, _index(spark, ("kept", 1, 1)))
    attractions = spark.createDataFrame([(7, "Big wheel", None)], "id long, name string, description string")
    with pytest.raises(Exception):
        index_jobs.restore_index(spark, root, str(export), attractions)
    export.mkdir()
    # The second line is damaged on purpose.
    (export / "part.txt").write_text('{"b":[{"docId":1,"freq":2}]}\n' + line + "\n")
    with pytest.raises(Exception):
        index_jobs.restore_index(spark, root, str(export), attractions)
    assert spark_rows(st.current_index(spark, root)) == [("kept", 1, 1)]
    (export / "part.txt").write_text('{"b" : [ {"docId":1, "freq":2} ]}\n')
    assert sorted(spark_rows(index_jobs.restore_index(spark, root, str(export), attractions))) == [("b", 1, 2), ("big", 7, 1), ("wheel", 7, 1)]


def test_the_export_to_restore_from_is_stored_small(spark, small_dir, tmp_path):
    def size(folder):
        return sum(path.stat().st_size for path in folder.rglob("part-*"))

    index_jobs.restore_saved_index(spark, small_dir, str(tmp_path / "restored"))
    index_jobs.save_index_json(spark, small_dir, str(tmp_path / "plain"))
    assert 0 < 2 * size(tmp_path / "restored" / "export") < size(tmp_path / "plain")


def test_added_attractions_replace_postings_under_their_ids(spark, tmp_path):
    saved = st.export_json(_index(spark, ("big", 7, 5), ("old", 7, 1), ("big", 8, 2)), str(tmp_path / "export"))
    attractions = spark.createDataFrame([(7, "Big wheel", None)], "id long, name string, description string")
    got = spark_rows(index_jobs.restore_index(spark, str(tmp_path / "index"), saved, attractions))
    assert sorted(got) == [("big", 7, 1), ("big", 8, 2), ("old", 7, 1), ("wheel", 7, 1)]


def test_postings_under_ids_skip_stored_blocks_of_other_documents(spark, tmp_path):
    rows = [("a", -5, 1), ("a", 3, 1), ("b", 3, 2), ("b", 4, 1), ("c", None, 1), ("c", 9, 1)]
    stored = st.publish_index(spark, str(tmp_path), _index(spark, *rows))
    found = st.postings_under(stored, spark.createDataFrame([(3,), (9,), (9,), (None,)], "doc_id long"))
    assert sorted(spark_rows(found.select("term", "doc_id", "freq"))) == [("a", 3, 1), ("b", 3, 2), ("c", 9, 1)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    assert "GreaterThanOrEqual(doc_id,3), LessThanOrEqual(doc_id,9)" in plan.getvalue()
    for none in ([], [(None,)]):
        assert st.postings_under(stored, spark.createDataFrame(none, "doc_id long")).count() == 0


def test_an_index_is_restored_without_attractions(spark, tmp_path):
    rows = [("a", -5, 1), ("b", 3, 2)]
    saved = st.export_json(_index(spark, *rows), str(tmp_path / "export"))
    attractions = spark.createDataFrame([], "id long, name string, description string")
    assert sorted(spark_rows(index_jobs.restore_index(spark, str(tmp_path / "index"), saved, attractions))) == rows


def test_a_folder_with_hidden_empty_and_unreadable_files(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name, text in {"top.txt": "top", "_x.txt": "hidden ride", "a/.y.txt": "dot", "a/b/empty.txt": "", "a/b/bad.txt": b"a \xff"}.items():
        (tmp_path / name).write_bytes(text if isinstance(text, bytes) else text.encode())
    os.symlink(tmp_path / "gone", tmp_path / "a" / "broken.txt")
    got = {path: text for path, _, text in spark_rows(files.read_tree(spark, str(tmp_path)))}
    assert got.pop("a/broken.txt", None) is None
    assert got == {"top.txt": "top", "_x.txt": "hidden ride", "a/.y.txt": "dot", "a/b/empty.txt": "", "a/b/bad.txt": "a �"}
    terms = index_jobs.index_text_folder(spark, str(tmp_path), str(tmp_path.parent / "out"))
    assert sorted(t for t, _, _ in spark_rows(terms)) == ["a", "dot", "hidden", "ride", "top", "�"]
    assert st.read_manifest(spark, str(tmp_path.parent / "out/index/manifest")).count() >= 5
