"""What happens from one reading of a unit to the next.

A unit may send a large share of all rows, so its readings are never ordered
as a whole: they are ordered within each day, and what crosses midnight is
settled on a few rows per unit and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.functions.columns import clean, col, long_form, present, quoted
from sensorlab.functions.labels import ABNORMAL, NORMAL, in_classes
from sensorlab.workspace import materialize


def stuck_runs(records: DataFrame, features: Sequence[str], longer_than: int = 2) -> DataFrame:
    """Runs of more than ``longer_than`` equal values of a sensor in neighbouring records of a unit.

    ``records`` holds each record once: ``record_id``, ``unit_code``,
    ``read_at`` and the sensors.  Missing values neither count nor break a run.
    """
    sensor = ["unit_code", "feature"]
    cells = _run_cells(records, features, longer_than)
    in_order = Window.partitionBy(*sensor, "day").orderBy("read_at", "record_id")
    runs = (cells.withColumn("run", F.sum("changed").over(in_order))
            .groupBy(*sensor, "day", "run", "value")
            .agg(F.min(F.struct("read_at", "record_id")).alias("first"), F.max("read_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("n_records")))
    # Only a day's first and last run can go on over midnight.
    last = F.max("run").over(Window.partitionBy(*sensor, "day"))
    runs = runs.withColumn("at_edge", (F.col("run") == 1) | (F.col("run") == last))
    runs = materialize(runs.where(F.col("at_edge") | (F.col("n_records") > longer_than)))
    by_day = Window.partitionBy(*sensor).orderBy("day", "run")
    goes_on = (F.col("run") == 1) & (F.col("value") == F.lag("value").over(by_day))
    joined = (runs.where("at_edge").withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("chain", F.sum("starts").over(by_day)).groupBy(*sensor, "chain", "value")
              .agg(F.min("first").alias("first"), F.max("ended_at").alias("ended_at"),
                   F.sum("n_records").alias("n_records")))
    return (runs.where("not at_edge").select(joined.drop("chain").columns).unionByName(joined.drop("chain"))
            .where(F.col("n_records") > longer_than)
            .select(*sensor, F.col("first.record_id").alias("first_record_id"), "value",
                    F.col("first.read_at").alias("started_at"), "ended_at", "n_records"))


def _run_cells(records: DataFrame, features: Sequence[str], longer_than: int) -> DataFrame:
    """The sensor values that can belong to a run longer than ``longer_than``; ``changed`` is 1 where a run starts.

    A value that differs from both known values around it in its day is a
    whole run by itself.  Neighbours are looked up before the sensors become
    rows, so each record is shuffled once and not once for every sensor.
    """
    ids = ["record_id", "unit_code", "read_at", "day"]
    # Adding zero turns -0.0 into 0.0.
    rows = records.withColumn("day", F.to_date("read_at")).select(
        *ids, *[(clean(f) + F.lit(0.0)).alias(f) for f in features])
    in_order = "OVER (PARTITION BY unit_code, day ORDER BY read_at, record_id)"
    rows = rows.select("*", *[F.expr(f"{side}({quoted(f)}) IGNORE NULLS {in_order}").alias(f"{side}_{i}")
                              for i, f in enumerate(features) for side in ("lag", "lead")])
    values, changed = [], []
    for i, f in enumerate(features):
        before, after = F.col(f"lag_{i}"), F.col(f"lead_{i}")
        alone = (col(f) != before) & (col(f) != after) & F.lit(longer_than > 0)
        values.append(F.when(~F.coalesce(alone, F.lit(False)), col(f)).alias(f))
        changed.append(F.when(col(f) == before, 0).otherwise(1))
    rows = rows.select(*ids, *values, *[F.col(f"lag_{i}") for i in range(len(features))])
    return long_form(rows, ids, features, "value", drop_missing=True, beside={"changed": changed})


def warning_signs(records: DataFrame, features: Sequence[str], label: str = "status") -> DataFrame:
    """How each sensor's values in the last normal record before an abnormal one differ from steady ones.

    Returns ``feature, n_before, mean_before, n_steady, mean_steady, shift``;
    the shift is in standard deviations of the steady values.
    """
    labelled = records.where(in_classes(col(label))).withColumn("day", F.to_date("read_at"))
    in_order = Window.partitionBy("unit_code", "day").orderBy("read_at", "record_id")
    days = labelled.groupBy("unit_code", "day").agg(
        F.min(F.struct("read_at", "record_id", col(label).alias("label"))).alias("first"))
    next_day = F.lead("first.label").over(Window.partitionBy("unit_code").orderBy("day"))
    following = F.coalesce(F.lead(col(label)).over(in_order), F.col("next_day"))
    rows = (labelled.join(days.select("unit_code", "day", next_day.alias("next_day")), ["unit_code", "day"])
            .withColumn("following", following).where(col(label) == NORMAL))
    totals, signs = [], []
    for i, feature in enumerate(features):
        before = F.when(F.col("following") == ABNORMAL, clean(feature))
        steady = F.when(F.col("following") == NORMAL, clean(feature))
        totals.append(F.struct(
            F.lit(feature).alias("feature"), F.count(before).alias("n_before"), F.avg(before).alias("mean_before"),
            F.count(steady).alias("n_steady"), F.avg(steady).alias("mean_steady"),
            F.when(F.min(steady) < F.max(steady), F.stddev_pop(steady)).alias("spread")).alias(f"sensor_{i}"))
        signs.append(F.col(f"sensor_{i}"))
    return (rows.agg(*totals).select(F.inline(F.array(*signs)))
            .withColumn("shift", (F.col("mean_before") - F.col("mean_steady")) / F.col("spread")).drop("spread"))


def utc_day() -> Column:
    """The number of the UTC day of ``read_at``, whatever the session's time zone."""
    return F.floor(F.unix_seconds("read_at") / 86_400)


def fill_gaps(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace missing sensor values by the unit's last known ones.

    ``records`` holds each record once: ``record_id``, ``unit_code``,
    ``read_at`` and the sensors, among other columns.  A value that was never
    known before becomes NULL.  Adds ``filled_features``, the replaced sensors.
    """
    place = F.struct("read_at", "record_id")
    days = records.withColumn("day", utc_day())
    known = {f"last_{i}": clean(f) for i, f in enumerate(features)}
    ends = days.groupBy("unit_code", "day").agg(
        *[F.max_by(value, F.when(value.isNotNull(), place)).alias(name) for name, value in known.items()])
    earlier = Window.partitionBy("unit_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("unit_code", "day", *[F.last(name, True).over(earlier).alias(name) for name in known])
    so_far = (Window.partitionBy("unit_code", "day").orderBy("read_at", "record_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    complete = {f: F.coalesce(F.last(value, True).over(so_far), F.col(name))
                for f, (name, value) in zip(features, known.items())}
    joined = days.join(carried, ["unit_code", "day"]).withColumn(
        "missing", F.array(*[F.when(~present(f), F.lit(f)) for f in features]))
    filled = F.array(*[F.when(col(f).isNotNull(), F.get("missing", F.lit(i))) for i, f in enumerate(features)])
    return (joined.select(*[complete[c].alias(c) if c in complete else col(c) for c in records.columns], "missing")
            .withColumn("filled_features", F.array_compact(filled)).drop("missing"))


def abnormal_stretches(records: DataFrame, features: Sequence[str], label: str = "status") -> DataFrame:
    """Stretches of neighbouring abnormal records of a unit that cannot be extended.

    ``records`` holds each record once.  Returns ``unit_code``,
    ``first_record_id``, ``started_at``, ``ended_at`` (the unit's next normal
    record, NULL if there is none), ``n_records`` and ``means`` (each sensor's
    mean, in order).  Records without a class neither count nor break a stretch.
    """
    labelled = records.where(in_classes(col(label))).withColumn("day", utc_day())
    in_order = Window.partitionBy("unit_code", "day").orderBy("read_at", "record_id")
    changed = F.coalesce(col(label) != F.lag(col(label)).over(in_order), F.lit(True)).cast("int")
    sums = [total for i, f in enumerate(features) for total in (
        F.sum(clean(f)).alias(f"sum_{i}"), F.count(clean(f)).alias(f"count_{i}"))]
    runs = (labelled.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_order))
            .groupBy("unit_code", "day", "run", col(label).alias("label"))
            .agg(F.min(F.struct("read_at", "record_id")).alias("first"), F.count("*").alias("n_records"), *sums))
    in_day = Window.partitionBy("unit_code", "day").orderBy("run")
    runs = runs.withColumn("ended_at", F.lead("first.read_at").over(in_day))
    # Only a day's first and last run can go on over midnight; the others are complete.
    at_edge = (F.col("run") == 1) | F.col("ended_at").isNull()
    runs = materialize(runs.where(at_edge | (F.col("label") == ABNORMAL)).withColumn("at_edge", at_edge))
    by_day = Window.partitionBy("unit_code").orderBy("day", "run")
    goes_on = (F.col("run") == 1) & (F.col("label") == F.lag("label").over(by_day))
    totals = ["n_records", *[f"{kind}_{i}" for i in range(len(features)) for kind in ("sum", "count")]]
    chains = (runs.where("at_edge").withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("chain", F.sum("starts").over(by_day)).groupBy("unit_code", "chain", "label")
              .agg(F.min("first").alias("first"), F.max_by("ended_at", F.struct("day", "run")).alias("ended_at"),
                   *[F.sum(c).alias(c) for c in totals]))
    next_chain = F.lead("first.read_at").over(Window.partitionBy("unit_code").orderBy("chain"))
    chains = chains.withColumn("ended_at", F.coalesce("ended_at", next_chain))
    columns = ["unit_code", "label", "first", "ended_at", *totals]
    means = F.array(*[F.try_divide(f"sum_{i}", f"count_{i}") for i in range(len(features))])
    return (runs.where("not at_edge").select(columns).unionByName(chains.select(columns))
            .where(F.col("label") == ABNORMAL)
            .select("unit_code", F.col("first.record_id").alias("first_record_id"),
                    F.col("first.read_at").alias("started_at"), "ended_at", "n_records", means.alias("means")))


def lead_feature(means: Column, usual: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """The sensor whose mean is furthest from its usual value, and how far: ``feature, deviation``.

    ``usual`` has each sensor's name, usual value and spread, in the order of
    ``means``; among equals, the first sensor leads.  NULL without a deviation.
    """
    found = []
    for i, (name, middle, spread) in enumerate(usual):
        if middle is not None and spread:
            deviation = (F.get(means, F.lit(i)) - F.lit(middle)) / F.lit(spread)
            found.append(F.when(deviation.isNotNull(), F.struct(
                F.abs(deviation).alias("size"), F.lit(-i).alias("place"), F.lit(name).alias("feature"),
                deviation.alias("deviation"))))
    if not found:
        return F.lit(None).cast("struct<feature: string, deviation: double>")
    return F.array_max(F.array(*found))


def current_stretches(records: DataFrame, label: str = "status") -> DataFrame:
    """Each unit's records of the current stretch of one class, and the one before the stretch.

    No other record can matter for the stretch, whatever arrives later.  The
    result holds every record once: ``unit_code``, ``record_id``, ``read_at``
    and the label.
    """
    place = F.struct("read_at", "record_id")
    last = (records.where(in_classes(col(label))).groupBy("unit_code", col(label)).agg(F.max(place).alias("last"))
            .groupBy("unit_code").agg(F.min("last").alias("before"), F.count("*").alias("n")))
    return (records.where(in_classes(col(label))).join(last, "unit_code")
            .where((F.col("n") == 1) | (place >= F.col("before")))
            .select("unit_code", "record_id", "read_at", col(label)).distinct())


def unit_board(stretches: DataFrame, label: str = "status") -> DataFrame:
    """One row per unit from :func:`current_stretches`: its class, since when, until when and how many records."""
    place = F.struct("read_at", "record_id")
    latest = stretches.groupBy("unit_code").agg(F.max_by(col(label), place).alias("now"))
    return (stretches.join(latest, "unit_code").where(col(label) == F.col("now"))
            .groupBy("unit_code", col(label)).agg(F.min("read_at").alias("since"), F.max("read_at").alias("last_read_at"),
                                                  F.count("*").alias("n_records")))
