"""Range joins of events with the intervals they fall into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(c) -> F.Column:
    """Months since year 0 (January of year y is 12 * y)."""
    return F.year(c) * 12 + F.month(c) - 1


def interval_join(events: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str,
                  how: str = "inner") -> DataFrame:
    """Events joined to the intervals of the same key with ``start <= at`` and (``end`` NULL or ``at <= end``).

    A range join without multiplying each event by every interval of its
    key: an interval is repeated for each month in which its key has an event
    and which it touches, and the equi-join on (key, month) only pairs an event
    with these before the exact date test. Each (event, interval) pair meets
    in exactly one month, and an event in a far month adds one month to the
    intervals that reach it. Intervals with a NULL start or an end before
    their start never match.
    """
    months = events.where(F.col(at).isNotNull()).select(
        F.col(key).alias("_i_key"), month_index(F.col(at)).alias("_i_bucket")).distinct()
    valid = intervals.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    touched = F.col("_i_bucket").between(month_index(F.col(start)), F.coalesce(month_index(F.col(end)), F.col("_i_bucket")))
    expanded = valid.join(months, (valid[key] == months["_i_key"]) & touched).drop(valid[key])
    dated = events.withColumn("_e_bucket", month_index(F.col(at)))
    cond = ((dated[key] == expanded["_i_key"]) & (dated["_e_bucket"] == expanded["_i_bucket"])
            & (expanded[start] <= dated[at]) & (expanded[end].isNull() | (dated[at] <= expanded[end])))
    return dated.join(expanded, cond, how).drop("_e_bucket", "_i_bucket", "_i_key")
