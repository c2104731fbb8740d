"""Live jobs over dump files that arrive in pieces."""

import os

from tickwatch.operators.pieces import split_pieces

FILE = "DUMP_20240124_073001.csv"
PIECE = "source_file string, piece_no long, piece string, carried boolean"


def test_lines_span_pieces(spark):
    rows = [(FILE, 1, "a\nb", False), (FILE, 2, "c", False), (FILE, 3, "", False), (FILE, 4, "d\n\ne\n", False), (FILE, 5, "f", False)]
    lines, left = split_pieces(spark.createDataFrame(rows, PIECE))
    assert [r.line for r in lines.orderBy("piece_no", "place").collect()] == ["a", "bcd", "", "e"]
    assert [tuple(r) for r in left.collect()] == [(FILE, 5, "f")]


def test_left_over_text_begins_the_next_line(spark):
    rows = [(FILE, 5, "f", True), (FILE, 6, "g", False), (FILE, 7, "h\n", False)]
    lines, left = split_pieces(spark.createDataFrame(rows, PIECE))
    assert [r.line for r in lines.collect()] == ["fgh"]
    assert [tuple(r) for r in left.collect()] == [(FILE, 7, "")]
