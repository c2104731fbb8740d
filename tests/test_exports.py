"""Cleansed dump files written for readers outside Spark."""

import csv

from tickwatch.operators.dump_lines import clean_dump_lines
from tickwatch.plans import runs
from tickwatch.sinks.text_files import write_text_files
from tickwatch.sources.dumps import read_clean_dumps

RAW = "source_file string, src_seq long, seq long, msg_type string, c2 string, c3 string, c4 string, price long, qty long, ts_ns long"
FILE = "DUMP_20240102_073001.DAT"


def test_fields_keep_their_text(spark):
    """Made-up fields with commas, quotes and line breaks, nulls, spaces, and a copied line; blocks of two line numbers."""
    at = 1_388_223_900_123_456_789
    rows = [
        (FILE, 9, 19, "N", "1", 'a,"b"', "x\ny", 5, 6, at), (FILE, 2, 12, None, "", " 7 ", "B", None, 0, at + 1), (FILE, 2, 12, None, "", " 7 ", "B", None, 0, at + 1),
        (FILE, 3, 13, "M", "1", "7", "B", 1, 1, at), (FILE, 4, 14, "T", "1", "2", "7", 10, 3, at - 123_456_789),
    ]
    lines = clean_dump_lines(spark.createDataFrame(rows, RAW), block=2).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no) for r in lines] == [("DUMP_20240102_073001.csv_Clean", n) for n in (1, 2, 3)]
    assert lines[0].line == "12,,, 7 ,B,,0,2023-12-28 09:45:00.123456790"
    assert lines[1].line == "14,T,1,2,7,10,3,2023-12-28 09:45:00.000000000"
    assert lines[2].line == '19,N,1,"a,""b""","x\ny",5,6,2023-12-28 09:45:00.123456789'


def test_files_hold_the_lines_and_are_replaced(spark, sf001, tmp_path):
    folder = tmp_path / "clean"
    folder.mkdir()
    lines = runs.export_clean_dumps(spark, sf001, str(folder))
    expected = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        expected.setdefault(row.file_name, []).append(row.line)
    shown = lambda: {f.name: f.read_text().split("\n")[:-1] for f in folder.iterdir() if not f.name.startswith(".")}
    assert shown() == expected
    assert all(len(fields) == 8 for name in expected for fields in csv.reader(expected[name]))
    assert read_clean_dumps(spark, str(folder)).count() == lines.count()
    first = min(expected)
    write_text_files(lines.where(f"file_name = '{first}' AND line_no <= 3"), str(folder))
    assert shown() == expected | {first: expected[first][:3]}
