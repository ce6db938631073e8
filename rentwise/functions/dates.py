"""Calendar columns that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(moment: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    local = moment.cast("timestamp_ntz")
    return F.trunc(F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)), "month")
