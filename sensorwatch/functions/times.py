"""Points in time as literals that don't depend on the driver's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(value: dt.datetime) -> Column:
    """``value`` as a timestamp; without a time zone it is UTC."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))
