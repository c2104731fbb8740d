"""Keys derived from dump file names and instrument symbols.

Dump files are named ``DUMP_<yyyyMMdd>_<6-digit stream code>.<ext>``; the
stream number is the code minus 73000 (``073001`` is stream 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_NAME_PATTERN = r"^DUMP_(\d{8})_(\d{6})\."
STREAM_CODE_OFFSET = 73000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_trade_date(source_file: Column | str = "source_file") -> Column:
    """The trading day in a dump file name."""
    day = F.regexp_extract(_col(source_file), FILE_NAME_PATTERN, 1)
    return F.try_to_date(day, "yyyyMMdd")


def file_stream_id(source_file: Column | str = "source_file") -> Column:
    """The stream number in a dump file name."""
    code = F.regexp_extract(_col(source_file), FILE_NAME_PATTERN, 2)
    return code.try_cast("int") - F.lit(STREAM_CODE_OFFSET)


def canonical_symbol(symbol: Column | str) -> Column:
    """Symbol with surrounding spaces removed and upper-cased; NULL when empty."""
    cleaned = F.upper(F.trim(_col(symbol)))
    return F.nullif(cleaned, F.lit(""))
