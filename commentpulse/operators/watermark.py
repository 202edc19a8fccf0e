"""The event-time watermark each record would see, in arrival order.

For a record, the watermark is the greatest event time among records that
arrived strictly earlier. That is an exclusive running maximum over the
arrival order, computed without gathering the table into one task:

1. records collapse to distinct arrival instants (microseconds), keeping
   their greatest event time;
2. instants are summarised per arrival second and per arrival day;
3. running maxima are taken over days (one row per day of the arrival span),
   over the seconds of each day (at most 86,400 per partition) and over the
   instants of each second (at most 1,000,000 per partition);
4. the three prefixes combine into each instant's watermark.

Every partition of a window function is bounded by the clock, not by the
number of records, so a burst of arrivals cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EARLIER = (Window.unboundedPreceding, -1)


def arrival_watermarks(records: DataFrame, arrival: str = "received_at",
                       event: str = "create_date") -> DataFrame:
    """``arrival_us`` (distinct arrival instants) and the ``watermark`` each saw."""
    inst = (records.groupBy(F.unix_micros(arrival).alias("arrival_us"))
                   .agg(F.max(event).alias("m"))
                   .withColumn("sec", F.floor(F.col("arrival_us") / 1_000_000))
                   .withColumn("day", F.floor(F.col("sec") / 86400)))
    secs = inst.groupBy("day", "sec").agg(F.max("m").alias("sm"))
    days = secs.groupBy("day").agg(F.max("sm").alias("dm"))
    day_before = days.select("day", F.max("dm").over(Window.orderBy("day").rowsBetween(*_EARLIER)).alias("before_day"))
    sec_before = (secs.select("day", "sec", F.max("sm").over(
                      Window.partitionBy("day").orderBy("sec").rowsBetween(*_EARLIER)).alias("before_sec"))
                      .join(day_before, "day")
                      .select("sec", F.greatest("before_day", "before_sec").alias("sec_watermark")))
    in_sec = inst.select("arrival_us", "sec", F.max("m").over(
        Window.partitionBy("sec").orderBy("arrival_us").rowsBetween(*_EARLIER)).alias("before_inst"))
    return (in_sec.join(sec_before, "sec")
                  .select("arrival_us", F.greatest("sec_watermark", "before_inst").alias("watermark")))


def with_arrival_watermark(records: DataFrame, arrival: str = "received_at",
                           event: str = "create_date") -> DataFrame:
    wm = arrival_watermarks(records, arrival, event)
    return records.withColumn("arrival_us", F.unix_micros(arrival)).join(wm, "arrival_us", "inner").drop("arrival_us")
