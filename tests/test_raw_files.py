"""Raw CSV files delivered in folders.  All files are made up for the test."""

from __future__ import annotations

import csv
import io

import pytest

from shoplens.sources.raw_files import cut_records, land_delivery_folders, records_of, upload_file_identity

FILES = "file_id bigint, folder_id bigint, file_name string, landed_at timestamp_ntz, content string"
ORDERS = "order_id,user_id,order_time"


@pytest.mark.parametrize(("text", "records"), [
    ("", []), ("\n\r\n\n", []), ("\ufeff", []),
    ("\ufeffa,b\r\n1, 2 \r\n", [["a", "b"], ["1", " 2 "]]),
    ('"a,""b""\r\nc",NA,\n\n"",x', [['a,"b"\r\nc', "NA", ""], ["", "x"]]),
    ("a,\n,", [["a", ""], ["", ""]]),
    ("one\rcell,b\r\n\r\n ", [["one\rcell", "b"], [" "]]),
    ('"a"b,"open\nto the end', [["ab", "open\nto the end"]]),
    ('""\n"x"', [[""], ["x"]]),
])
def test_records_of_a_text(text, records):
    assert list(records_of(text)) == records


def test_delivered_texts_read_like_the_csv_module_reads_them(spark, small_store):
    files = spark.read.parquet(f"{small_store}/landed_file.parquet")
    expected = {}
    for row in files.collect():
        text = io.StringIO(row.content.removeprefix("\ufeff"), newline="")
        for number, cells in enumerate((r for r in csv.reader(text) if r), 1):
            expected[row.file_id, number] = cells
    assert {(r.file_id, r.line_no): r.cells for r in cut_records(files).collect()} == expected


def test_folders_are_landed_whole_or_refused(spark, tmp_path):
    wide = ORDERS + "".join(f",c{i}" for i in range(700))
    files = [
        (1, 1, "order_info.csv", "some,header\n1,2"),  # the name decides
        (2, 1, "people.csv", "用户id,年龄\n7,30\n"),
        (3, 1, "notes.csv", "a,b\n1,2"),
        (4, 1, "empty.csv", ""),
        (5, 2, "ORDER_INFO.csv", ORDERS + "\n1,2,3"),  # another case is no name: the header decides
        (6, 2, "order_info.csv", "x\n1"),
        (7, 2, "user_info.csv", "user_id\n1"),
        (8, 3, "wide.csv", wide + "\n" + ",".join("v" * 703)),
        (9, 3, "payment_info.csv", ""),  # no records, so no second file of anything
    ]
    store, landing = str(tmp_path / "store"), str(tmp_path / "landing")
    frame = spark.createDataFrame([(*f[:3], None, f[3]) for f in files], FILES)
    frame.write.parquet(f"{store}/landed_file.parquet")
    found = {(r.file_id, r.line_no): (r.table_name, len(r.cells)) for r in land_delivery_folders(spark, store, landing).collect()}
    assert found == {
        (1, 1): ("order_info", 2), (1, 2): ("order_info", 2), (2, 1): ("user_info", 2), (2, 2): ("user_info", 2),
        (8, 1): ("order_info", 703), (8, 2): ("order_info", 703),
    }
    refused = spark.read.parquet(f"{landing}/refused_folder.parquet").collect()
    assert [tuple(r) for r in refused] == [(2, "duplicate_detected_table", "order_info")]
    landed = spark.read.parquet(f"{landing}/upload_rows.parquet")
    assert {"upload_id", "source_name", "file_hash", "uploaded_at", "line_no", "cells"} <= set(landed.columns)
    sizes = {r.file_id: (r.file_size, r.too_large) for r in upload_file_identity(spark, store, max_bytes=100).collect()}
    assert sizes[2] == (21, False) and sizes[8][1] and sizes[4] == (0, False)
