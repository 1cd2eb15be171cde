"""Daily activity, its trend, and where complaints cluster.

Each report has two steps. The first reduces the request table to counts in
one pass, combined map-side, so a hot agency, borough or category costs no
more shuffle than a small one. The second works on those counts alone and
reads them several times: write them first (``workspace.written_once``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Grid cells per degree.
CELLS_PER_DEGREE = 64
# Days on each side of a day in its centred weekly mean.
TREND_REACH = 3


def _every_day(counts: DataFrame, group: str, bounds: DataFrame, columns) -> DataFrame:
    """``counts`` with a row for every group and day of ``bounds`` (one row: first, last), zeros filled in."""
    days = F.explode(F.sequence("first", "last")).alias("day")
    empty = counts.select(group).distinct().crossJoin(F.broadcast(bounds.where("first IS NOT NULL")))
    zeros = empty.select(group, days, *[F.lit(0).cast("bigint").alias(c) for c in columns])
    # A union, not a join: NULL is a group of its own.
    filled = counts.select(group, "day", *columns).unionByName(zeros)
    return filled.groupBy(group, "day").agg(*[F.sum(c).alias(c) for c in columns])


def daily_moves(requests: DataFrame) -> DataFrame:
    """Requests opened and closed per agency and day; without creation time, or closed before created, left out."""
    created, closed = F.col("created_date"), F.col("closed_date")
    rows = requests.where(created.isNotNull() & (closed.isNull() | (closed >= created)))
    moves = F.array(F.struct(created.cast("date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                    F.struct(closed.cast("date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    return (rows.select("agency", F.inline(moves)).where("day IS NOT NULL")
            .groupBy("agency", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))


def daily_backlog(moves: DataFrame) -> DataFrame:
    """Opened, closed and still open at the end of every day, per agency, from :func:`daily_moves`.

    Days run from the first to the last creation day of all agencies.
    """
    bounds = moves.where("opened > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    last = bounds.select("last")
    days = _every_day(moves, "agency", bounds, ("opened", "closed"))
    days = days.join(F.broadcast(last), F.col("day") <= F.col("last"))
    so_far = Window.partitionBy("agency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "agency", "opened", "closed",
                       F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))


def daily_requests(requests: DataFrame) -> DataFrame:
    """Requests created per borough and day; rows without a borough or creation time are left out."""
    rows = requests.where("created_date IS NOT NULL AND borough IS NOT NULL AND borough != ''")
    return rows.groupBy("borough", F.col("created_date").cast("date").alias("day")).agg(F.count("*").alias("requests"))


def volume_trend(counts: DataFrame) -> DataFrame:
    """Trend, weekly pattern and remainder of each borough's daily volume, from :func:`daily_requests`.

    The trend is the mean of the seven days centred on a day; the pattern is
    the mean distance from it per weekday, shifted to sum to zero over a
    week. Under 13 days not every weekday has a trend, so there is no pattern.
    """
    bounds = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = _every_day(counts, "borough", bounds, ("requests",)).crossJoin(F.broadcast(bounds))
    week = Window.partitionBy("borough").orderBy("day").rowsBetween(-TREND_REACH, TREND_REACH)
    whole = F.count("*").over(week) == 2 * TREND_REACH + 1
    days = days.withColumn("trend", F.when(whole, F.avg("requests").over(week)))
    days = days.withColumn("distance", F.col("requests") - F.col("trend"))
    weekday = F.avg("distance").over(Window.partitionBy("borough", F.dayofweek("day")))
    # The first seven days hold each weekday once.
    first_week = F.when(F.datediff("day", "first") < 7, F.col("weekday"))
    centre = F.avg(first_week).over(Window.partitionBy("borough"))
    enough = F.datediff("last", "first") + 1 >= 13
    days = days.withColumn("weekday", weekday).withColumn("seasonal", F.when(enough, F.col("weekday") - centre))
    return days.select("borough", "day", "requests", _rounded(F.col("trend"), 6).alias("trend"),
                       _rounded(F.col("seasonal"), 6).alias("seasonal"),
                       _rounded(F.col("distance") - F.col("seasonal"), 6).alias("residual"))


def _rounded(value: Column, places: int) -> Column:
    # Adding 0.0 turns -0.0 into 0.0.
    return F.round(value, places) + F.lit(0.0)


def cell_counts(requests: DataFrame) -> DataFrame:
    """Requests per complaint type and grid cell; rows without a type or a real position are left out."""
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    rows = requests.where(placed & F.col("complaint_type").isNotNull() & (F.col("complaint_type") != ""))
    return rows.groupBy("complaint_type", F.floor(lat * CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
                        F.floor(lon * CELLS_PER_DEGREE).cast("int").alias("lon_cell")).agg(F.count("*").alias("requests"))


def _spread(cells: DataFrame, keep, value: Column) -> DataFrame:
    """Each cell's value once for itself and once for each of its eight neighbours; ``own`` is set on its own cell only."""
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    moved = cells.select(*keep, "lat_cell", "lon_cell", value.alias("value"), F.inline(steps))
    return moved.select(*keep, (F.col("lat_cell") + F.col("a")).alias("lat_cell"),
                        (F.col("lon_cell") + F.col("b")).alias("lon_cell"), "value",
                        F.when((F.col("a") == 0) & (F.col("b") == 0), F.col("value")).alias("own"))


def hot_spots(cells: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of each complaint type in each cell that has it, from :func:`cell_counts`.

    Neighbourhood sums come from spreading each cell's count to the cells
    around it and adding up, without joining cells to each other. The score
    is NULL where a type is equally frequent everywhere or the neighbourhood
    is the whole grid.
    """
    place = ["lat_cell", "lon_cell"]
    grid = cells.select(*place).distinct()
    size = grid.agg(F.count("*").alias("n"))
    weights = (_spread(grid, [], F.lit(1)).groupBy(*place).agg(F.sum("value").alias("w"), F.max("own").alias("own"))
               .where("own IS NOT NULL").drop("own"))
    around = (_spread(cells, ["complaint_type"], F.col("requests")).groupBy("complaint_type", *place)
              .agg(F.sum("value").alias("t"), F.max("own").alias("requests")).where("requests IS NOT NULL"))
    x = F.col("requests").cast("decimal(18,0)")
    types = cells.groupBy("complaint_type").agg(F.sum(x).cast("decimal(18,0)").alias("total"), F.sum(x * x).alias("squares"))
    n, w, t, total = F.col("n"), F.col("w"), F.col("t"), F.col("total")
    # n² times the variance, in whole numbers, so that equal counts give exactly 0.
    spread = (n.cast("decimal(12,0)") * F.col("squares").cast("decimal(25,0)") - total * total).cast("double")
    above = (n * t - total.cast("double") * w).cast("double")
    scale = F.sqrt(spread) * F.sqrt(w * (n - w) / F.nullif(n - 1, F.lit(0)))
    score = F.when((spread > 0) & (w < n), above / F.nullif(scale, F.lit(0.0)))
    joined = around.join(weights, place).join(types, "complaint_type").crossJoin(F.broadcast(size))
    return joined.select("complaint_type", *place, "requests", _rounded(score, 4).alias("score"))
