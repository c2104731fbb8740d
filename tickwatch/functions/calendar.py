"""Calendar expressions: free-text holiday dates and weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a holiday date, each with the full shape its text must
# have: d-MMM-yyyy, yyyy-MM-dd, MMM d, yyyy and MM/dd/yyyy (month first).
# Month names are English three-letter abbreviations; Spark matches them in any case.
HOLIDAY_FORMATS = [
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
]


def parse_holiday_text(text: Column | str) -> Column:
    """Parse one free-text holiday into a date; NULL when it matches no accepted spelling."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.coalesce(
        *[F.when(trimmed.rlike(shape), F.try_to_date(trimmed, fmt)) for shape, fmt in HOLIDAY_FORMATS]
    )


def weekday_monday0(day: Column | str) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    day = F.col(day) if isinstance(day, str) else day
    return F.weekday(day)
