"""Distinct ids of any set of feeds, estimated from a small stored summary per feed and kind.

A summary is a HyperLogLog sketch of at most 16 KB. Sketches of several feeds
merge into that of their union, in which an id that many feeds use counts
once, so further questions never read the feeds again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import ParameterError
from ..sources.archives import FEED_ID, MARKER, TABLE, staged_value

# Kind of each table's ids, and their column.
KINDS = {
    "agency": ("agencies", "agency_id"), "stops": ("stops", "stop_id"), "routes": ("routes", "route_id"), "trips": ("trips", "trip_id"),
    "shapes": ("shapes", "shape_id"), "calendar": ("services", "service_id"), "calendar_dates": ("services", "service_id"),
}
# 2 ** 14 registers: a standard error of 0.8 %.
REGISTERS_LOG2 = 14


def id_summaries(staged: DataFrame) -> DataFrame:
    """One sketch per feed and kind of the ids in staged rows: (feed_id, kind, sketch)."""
    rows = staged.where(~F.col(MARKER))
    ids = [rows.where(F.col(TABLE) == t).select(FEED_ID, F.lit(kind).alias("kind"), staged_value(column).alias("id"))
           for t, (kind, column) in KINDS.items()]
    return reduce(DataFrame.union, ids).groupBy(FEED_ID, "kind").agg(F.hll_sketch_agg("id", F.lit(REGISTERS_LOG2)).alias("sketch"))


def count_in_sets(summaries: DataFrame, sets: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Estimated distinct ids of every kind in each named set of feeds: (set_name, kind, ids_estimate).

    A set is a list of feed ids or an SQL condition on ``feed_id``. Sets may
    overlap; one without feeds counts zero.
    """
    if not sets:
        raise ParameterError("name at least one set of feeds")
    holds = {name: F.expr(of) if isinstance(of, str) else F.col(FEED_ID).isin(list(of)) for name, of in sets.items()}
    member_of = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in holds.items()]))
    found = (
        summaries.withColumn("set_name", F.explode(member_of)).groupBy("set_name", "kind")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("ids_estimate"))
    )
    kinds = sorted({kind for kind, _ in KINDS.values()})
    wanted = summaries.sparkSession.createDataFrame([(s, k) for s in sets for k in kinds], "set_name string, kind string")
    return wanted.join(found, ["set_name", "kind"], "left").select("set_name", "kind", F.coalesce("ids_estimate", F.lit(0.0)).alias("ids_estimate"))
