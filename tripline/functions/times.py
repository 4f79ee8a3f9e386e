"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    minute,
    month,
    second,
    unix_date,
    weekday,
)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Extract the hour, weekday (Monday is 0), month and day of month."""
    return {
        "hour": hour(ts),
        "weekday": weekday(ts),
        "month": month(ts),
        "day": dayofmonth(ts),
    }


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    days = unix_date(ts.cast("date")).cast("long")
    return days * 86_400 + hour(ts) * 3_600 + minute(ts) * 60 + second(ts)
