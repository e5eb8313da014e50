"""How late the records of the large file arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlab.sources import tables


def late_arrivals(spark: SparkSession, tables_dir: str, lag_seconds: float = 3600.0) -> DataFrame:
    """Records that arrived after a record of their unit read over ``lag_seconds`` later.

    A unit may send a large share of all rows, so the newest reading so far
    is looked up within each unit's day of arrival; what came on earlier days
    is one value per unit and day.
    """
    first = tables.arrivals(spark, tables_dir).groupBy("record_id").agg(F.min("arrived_at").alias("arrived_at"))
    records = tables.big_readings(spark, tables_dir).select("record_id", "unit_code", "read_at").distinct()
    arrived = records.join(first, "record_id").withColumn("day", F.to_date("arrived_at"))
    days = arrived.groupBy("unit_code", "day").agg(F.max("read_at").alias("newest"))
    earlier_days = Window.partitionBy("unit_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("unit_code", "day", F.max("newest").over(earlier_days).alias("newest_before"))
    same_day = (Window.partitionBy("unit_code", "day").orderBy(F.unix_micros("arrived_at"))
                .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.greatest("newest_today", "newest_before")
    lag = (F.unix_micros("newest_read_at") - F.unix_micros("read_at")) / 1e6
    return (arrived.withColumn("newest_today", F.max("read_at").over(same_day)).join(days, ["unit_code", "day"])
            .withColumn("newest_read_at", newest).withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > lag_seconds)
            .select("record_id", "unit_code", "read_at", "arrived_at", "newest_read_at", "lag_seconds"))


LATE_ARRIVALS_SQL = """
WITH records AS (SELECT DISTINCT record_id, unit_code, read_at FROM reactor_readings_big),
firsts AS (SELECT record_id, min(arrived_at) AS arrived_at FROM record_arrivals GROUP BY record_id),
seen AS (
  SELECT *, max(read_at) OVER (PARTITION BY unit_code ORDER BY epoch_us(arrived_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_read_at
  FROM records JOIN firsts USING (record_id))
SELECT record_id, unit_code, read_at, arrived_at, newest_read_at,
       (epoch_us(newest_read_at) - epoch_us(read_at)) / 1e6 AS lag_seconds
FROM seen WHERE epoch_us(newest_read_at) - epoch_us(read_at) > 3600000000
"""
