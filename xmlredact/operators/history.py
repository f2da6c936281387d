"""The history of bookings: one row for each state, with the time in which it held.

One booking can have a large part of all pushes.  Pushes are therefore put in order over all
tasks, not booking by booking: a task finds the changes within its range, and a booking that
lies in several ranges is mended at their borders, with one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmlredact.operators.bookings import with_name_time
from xmlredact.plans.staging import materialize
from xmlredact.sources import fs as xfs

TRACKED = ("recordLocator", "GDS", "platformID", "etrHits")


def booking_history(records: DataFrame, work: str, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """``PNRid``, ``version``, ``valid_from``, ``valid_to``, the ``tracked`` fields and ``pushes``.

    A booking's pushes are ordered by the time in their file's name, then by file name and by the
    tracked fields, nulls first.  A push opens a new version if any tracked field differs from the
    push before; null equals null.  ``valid_to`` is null for the last version, and ``pushes``
    counts the rows of a version.  The order in which rows arrive does not matter.

    Rows whose file name has no time take no part and are listed in ``set_aside`` in ``work``, a
    folder for this run's intermediate data.
    """
    timed = with_name_time(records).select("PNRid", "name_time", "fileName", *tracked)
    timed.filter("name_time is null").select("PNRid", "fileName").write.mode("overwrite").json(xfs.join(work, "set_aside"))
    order = ["name_time", "fileName", *tracked]
    tasks = records.sparkSession.sparkContext.defaultParallelism
    ranged = timed.filter("name_time is not null").repartitionByRange(tasks, "PNRid", *order)
    rows = materialize(ranged.withColumn("range", F.spark_partition_id()), xfs.join(work, "ranges"))

    # what a booking's earlier range leaves to the next one
    state = F.struct(*tracked)
    last = rows.groupBy("PNRid", "range").agg(F.max_by(state, F.struct(*order)).alias("last"))
    ranges = Window.partitionBy("PNRid").orderBy("range")
    before = last.select("PNRid", "range", F.lag("last").over(ranges).alias("before"))
    own = Window.partitionBy("PNRid", "range").orderBy(*order)
    # a missing state is null, unlike one whose fields are null
    earlier = F.coalesce(F.lag(state).over(own), F.col("before"))
    opened = rows.join(before, ["PNRid", "range"]).withColumn("opens", (~state.eqNullSafe(earlier)).cast("long"))
    counted = opened.withColumn("own", F.sum("opens").over(own))
    runs = counted.groupBy("PNRid", "range", "own").agg(
        F.min("name_time").alias("valid_from"), F.count(F.lit(1)).alias("pushes"), F.first(state).alias("state")
    )
    runs = materialize(runs, xfs.join(work, "runs"))

    # number versions over all ranges; a run that goes on from the range before joins its version
    opened = runs.groupBy("PNRid", "range").agg(F.max("own").alias("opened"))
    offset = F.coalesce(F.sum("opened").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = runs.join(opened.select("PNRid", "range", offset.alias("offset")), ["PNRid", "range"])
    versions = numbered.groupBy("PNRid", (F.col("offset") + F.col("own")).alias("version")).agg(
        F.min("valid_from").alias("valid_from"), F.sum("pushes").alias("pushes"), F.first("state").alias("state")
    )
    following = versions.select("PNRid", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["PNRid", "version"], "left").select("PNRid", "version", "valid_from", "valid_to", "state.*", "pushes")
