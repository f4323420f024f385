"""Column-oriented JSON documents reshaped to rows."""

from __future__ import annotations

from raw_rows import GOLDEN_DRG_BODY, drg_documents
from wardbook.operators import curate
from wardbook.schemas import DRG_DOCUMENT_COLUMNS
from wardbook.sources.column_json import column_json_to_rows, logical_row_counts


def test_cells_keep_json_number_text(spark):
    docs = drg_documents(spark, [GOLDEN_DRG_BODY])
    rows = {r.row_index: r for r in column_json_to_rows(docs, DRG_DOCUMENT_COLUMNS).collect()}
    assert sorted(rows) == [0, 2, 10]
    assert rows[10].drg == "776" and rows[10].mdc == "20.0" and rows[0].mdc is None
    assert rows[2].short_description is None


def test_missing_index_gives_null_not_shift(spark):
    body = GOLDEN_DRG_BODY.replace('"Type":{"0":"P","10":"M","2":"P"}', '"Type":{"0":"P","10":"M"}')
    got = sorted(tuple(r) for r in curate.build_drg_code(drg_documents(spark, [body])).collect())
    assert got == [("007", "Graft", None, "P"), ("038", "Lens", "02", None), ("776", "Detox", "20", "M")]


def test_missing_column_keeps_rows(spark):
    body = GOLDEN_DRG_BODY.replace(',"Type":{"0":"P","10":"M","2":"P"}', "")
    got = curate.build_drg_code(drg_documents(spark, [body])).collect()
    assert len(got) == 3 and all(r.type is None for r in got)


def test_documents_are_kept_apart(spark):
    docs = drg_documents(spark, [GOLDEN_DRG_BODY, '{"DRG":{"0":"038","1":5.0}}'], ["a.json", "b.json"])
    counts = {r.file_name: r.rows for r in logical_row_counts(docs).collect()}
    assert counts == {"a.json": 3, "b.json": 2}
    widest = {(r.file_name, r.row_index): r.code for r in curate.pad_codes_to_widest(docs).collect()}
    assert widest[("a.json", 0)] == "007" and widest[("b.json", 1)] == "05" and widest[("b.json", 0)] == "38"


def test_malformed_document_gives_no_rows(spark):
    docs = drg_documents(spark, ["{not json"])
    assert column_json_to_rows(docs, DRG_DOCUMENT_COLUMNS).count() == 0


def test_documents_without_columns(spark):
    from wardbook.sources.column_json import column_json_to_rows

    docs = drg_documents(spark, ["{}"])
    assert column_json_to_rows(docs, None).count() == 0
