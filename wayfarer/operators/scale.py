"""Stand-in trips: seeded jitter and expansion to a target row count.

The expansion proves the jobs at sizes the stored data does not reach.  Each
trip first makes one row for each run of copies, those rows are spread over the
cluster, and each then makes the copies of its run.  So a hundred trips grow to
millions over many tasks, and no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.jitter import AXES, DEFAULT_SEED, jittered
from wayfarer.operators.ranking import positions

# Copies of a trip that one row stands for while rows are spread.
RUN_COPIES = 1000
# Rows that one task makes, about.
TASK_ROWS = 2_000_000

SCALED_SCHEMA = (
    "id BIGINT, source_id BIGINT, copy INT, region STRING, datetime TIMESTAMP, datasource STRING, "
    "origin_lon DOUBLE, origin_lat DOUBLE, destination_lon DOUBLE, destination_lat DOUBLE"
)

_COORDS = {
    "origin_lon": ("origin_coord", "lon"),
    "origin_lat": ("origin_coord", "lat"),
    "destination_lon": ("destination_coord", "lon"),
    "destination_lat": ("destination_coord", "lat"),
}


def jitter_coordinates(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every coordinate shifted by its seeded 0.0020-0.0100 degree step."""
    return trips.select(
        "id",
        *[
            jittered(F.col(f"{point}.{axis}"), F.col("id"), AXES[name], seed).alias(name)
            for name, (point, axis) in _COORDS.items()
        ],
    )


def _step_sql(id_sql: str, copy_sql: str, axis: int, seed: int) -> str:
    mixed = f"({id_sql} * 48271 + {copy_sql} * 69621 + {axis * 40692 + seed * 16807})"
    return f"(20 + ((({mixed} % 2147483647) * 48271) % 2147483647) % 81)"


JITTER_COORDINATES_SQL = "SELECT id, " + ", ".join(
    f"{point}.{axis} + {_step_sql('id', '0', AXES[name], DEFAULT_SEED)} / 10000.0 AS {name}"
    for name, (point, axis) in _COORDS.items()
) + " FROM trip"


def scale_out_trips(trips: DataFrame, target_rows: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Expand ``trips`` (M rows) to exactly ``target_rows`` rows (default 10 M).

    Row r is copy ``r div M`` of the ``(r mod M)``-th trip in id order.  Copy 0
    equals its source; later copies shift each coordinate by a step fixed by
    (source id, copy, axis, seed).  New ids are ``r + 1``.  M comes from the
    numbering; only a given target is compared with a count of the trips.
    """
    if target_rows is not None and target_rows <= 0:
        return trips.sparkSession.createDataFrame([], SCALED_SCHEMA)
    numbered = positions(
        trips.select("id", "region", "datetime", "datasource", "origin_coord", "destination_coord"),
        ["id"],
        "_ord",
        total_col="_m",
    ).withColumn("_ord", F.col("_ord") - 1)
    m = F.col("_m")
    n = 10 * m if target_rows is None else F.lit(int(target_rows))
    copies = F.ceil((n - F.col("_ord")) / m).cast("int")
    runs = numbered.where(F.col("_ord") < n).withColumns(
        {"_last": copies - 1, "_run": F.explode(F.sequence(F.lit(0), copies - 1, F.lit(RUN_COPIES)))}
    )
    if target_rows is not None and target_rows > RUN_COPIES * trips.count():
        tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs = runs.repartition(max(tasks, int(target_rows) // TASK_ROWS), "_ord", "_run")
    run_end = F.least(F.col("_run") + (RUN_COPIES - 1), F.col("_last"))
    expanded = runs.withColumn("copy", F.explode(F.sequence(F.col("_run"), run_end)))
    shifted = {
        name: F.when(F.col("copy") == 0, F.col(f"{point}.{axis}")).otherwise(
            jittered(F.col(f"{point}.{axis}"), F.col("id"), AXES[name], seed, F.col("copy"))
        )
        for name, (point, axis) in _COORDS.items()
    }
    return expanded.select(
        (F.col("copy").cast("long") * m + F.col("_ord") + 1).alias("id"),
        F.col("id").alias("source_id"),
        F.col("copy").cast("int").alias("copy"),
        "region",
        "datetime",
        "datasource",
        *[value.alias(name) for name, value in shifted.items()],
    )


SCALE_OUT_TRIPS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY id) - 1 AS ord, count(*) OVER () AS m FROM trip
)
SELECT CAST(c.copy * m + ord + 1 AS BIGINT) AS id, id AS source_id, CAST(c.copy AS INTEGER) AS copy,
       region, datetime, datasource,
""" + ",\n".join(
    f"       CASE WHEN c.copy = 0 THEN {point}.{axis} ELSE {point}.{axis} + "
    f"{_step_sql('id', 'c.copy', AXES[name], DEFAULT_SEED)} / 10000.0 END AS {name}"
    for name, (point, axis) in _COORDS.items()
) + """
FROM numbered, range(10) AS c(copy)
"""

