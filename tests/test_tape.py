"""The consolidated tape on hand-made trades."""

import datetime as dt

from tickwatch.operators.tape import consolidated_tape

DAY = dt.date(2024, 1, 2)
TICK = "source_file string, trade_date date, stream_id int, seq long, msg_type string, token long, side string, price long, qty long, ts timestamp"


def _trade(seq, second, price, qty=1, token=7, stream=1):
    at = dt.datetime(2024, 1, 2, 9, 15, tzinfo=dt.UTC) + dt.timedelta(seconds=second)
    return (f"f{stream}", DAY, stream, seq, "T", token, None, price, qty, at)


def test_values_are_carried_over_minutes(spark):
    """Quiet minutes, minutes at one price, a late line, equal times in two streams, and a quantity of 0."""
    rows = [
        _trade(1, 0, 10, 0), _trade(2, 1, 10, 2), _trade(3, 61, 10, 1), _trade(4, 125, 12, 3), _trade(5, 130, 12), _trade(6, 400, 12),
        _trade(7, 405, 9), _trade(9, 600, 9, stream=2), _trade(8, 600, 9), _trade(10, 2, 500, token=8), _trade(11, 62, 10), _trade(12, 63, None),
    ]
    master = spark.createDataFrame([(7, "AAA", "EQ"), (8, "BBB", "EQ")], "token long, symbol string, series string")
    tape = consolidated_tape(spark.createDataFrame(rows, TICK), master).orderBy("position").collect()
    assert [r.position for r in tape] == list(range(1, 12))
    assert [r.seq for r in tape] == [1, 2, 10, 3, 11, 4, 5, 6, 7, 8, 9]
    own = [r for r in tape if r.token == 7]
    assert [r.direction for r in own] == [0, 0, 0, 0, 1, 1, 1, -1, -1, -1]
    assert [r.day_qty for r in own] == [0, 2, 3, 4, 7, 8, 9, 10, 11, 12]
    assert [r.day_price for r in own] == [None, 10, 10, 10, 76 // 7, 88 // 8, 100 // 9, 109 // 10, 118 // 11, 127 // 12]
