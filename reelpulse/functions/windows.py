"""Tumbling time windows aligned to 1970-01-01 UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WINDOW = "30 seconds"


def window_end(ts: Column, duration: str = DEFAULT_WINDOW) -> Column:
    """End of the tumbling ``[start, end)`` window holding ``ts``."""
    return F.window(ts, duration).end
