"""Least-squares trends of volume on hour of day, for many series at once.

A series is identified by ``keys`` (a sheet's series, a pickup zone). Points
are ``(x, y)`` rows; several days pool onto the same hour of day and missing
hours are not filled. Every fit is one grouped aggregation of sums, so each
series costs a handful of partial aggregates per task whatever its size, and
the model is one row per series.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numbers import parse_grouped_int
from tripflow.functions.timestamps import sheet_day, sheet_hour_of_day

# Points of a mean day that a series, or one hour of it, must outweigh before its own volumes count more.
SERIES_PRIOR, HOUR_PRIOR = 30, 10


def to_series(volume: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Map each volume-sheet row to a point, keeping its series; no grouping.

    ``x`` is the hour of day of ``hourly`` (``yyyy/M/d H:m`` exactly, else
    null) and ``y`` the volume with thousands commas removed (else null).
    """
    return volume.select(
        *keys,
        sheet_hour_of_day("hourly").alias("x"),
        parse_grouped_int("trading_volume").alias("y"),
    )


def to_dated_series(volume: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """The points of :func:`to_series` with the ``day`` they belong to."""
    return volume.select(
        *keys,
        sheet_day("hourly").alias("day"),
        sheet_hour_of_day("hourly").alias("x"),
        parse_grouped_int("trading_volume").alias("y"),
    )


def usable_points(series: DataFrame) -> DataFrame:
    """Points with both coordinates present.

    Emitted through a generator rather than a filter, so the optimizer does
    not push the test below the projection and parse each row twice.
    """
    usable = F.col("x").isNotNull() & F.col("y").isNotNull()
    point = F.struct(*[F.col(c) for c in series.columns])
    return series.select(F.inline(F.when(usable, F.array(point))))


def series_moments(points: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Per series: point count, means and the sums the trend is built from.

    A sum that 64 bits cannot hold is null, for its own series only.
    """
    # Summed as decimals, which hold any sum of 64-bit volumes.
    x, y = F.col("x").cast("decimal(10,0)"), F.col("y").cast("decimal(19,0)")
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(x.cast("double")).alias("mean_x"),
        F.avg(y.cast("double")).alias("mean_y"),
        F.sum(x).try_cast("long").alias("sum_x"),
        F.sum(y).try_cast("long").alias("sum_y"),
        F.sum(x * x).try_cast("long").alias("sum_xx"),
        F.sum(x * y).try_cast("long").alias("sum_xy"),
    )


def _moments_with_range(points: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    # Wide enough that no sum of 64-bit volumes overflows.
    x, y = F.col("x").cast("decimal(10,0)"), F.col("y").cast("decimal(19,0)")
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(x * y).alias("sum_xy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )


def _slope_intercept(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> tuple[Column, Column]:
    """Least-squares slope and intercept from the exact integer sums.

    slope = (Σxy − x̄Σy) / (Σx² − x̄Σx) and intercept = ȳ − slope·x̄, evaluated
    in that order in double precision. With x an hour of day the denominator
    is n times the variance of x, so the form is well conditioned at any n.
    """
    count = n.cast("double")
    mean_x, mean_y = sx.cast("double") / count, sy.cast("double") / count
    slope = (sxy.cast("double") - mean_x * sy.cast("double")) / (sxx.cast("double") - mean_x * sx.cast("double"))
    return slope, mean_y - slope * mean_x


def fit_trend(points: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Closed-form least-squares line per series: ``*keys, points, slope, intercept``.

    Slope and intercept are null when every x of the series is equal.
    """
    m = _moments_with_range(points, keys)
    slope, intercept = _slope_intercept(
        F.col("points"), F.col("sum_x"), F.col("sum_y"), F.col("sum_xx"), F.col("sum_xy")
    )
    varies = F.col("min_x") != F.col("max_x")
    return m.select(
        *keys,
        "points",
        F.when(varies, slope).alias("slope"),
        F.when(varies, intercept).alias("intercept"),
    )


def fit_linear_model(
    points: DataFrame, keys: tuple[str, ...] = ("series",), at: float = 13
) -> DataFrame:
    """Ordinary least squares with intercept per series, and its prediction at ``at``.

    Returns ``*keys, points, intercept, slope, prediction``. Unlike the closed
    form, a series whose x never varies gets slope 0 and the mean of y as
    intercept (the minimum-norm solution), so every series has a prediction.
    """
    m = _moments_with_range(points, keys)
    slope, intercept = _slope_intercept(
        F.col("points"), F.col("sum_x"), F.col("sum_y"), F.col("sum_xx"), F.col("sum_xy")
    )
    varies = F.col("min_x") != F.col("max_x")
    mean_y = F.col("sum_y").cast("double") / F.col("points").cast("double")
    fitted = m.select(
        *keys,
        "points",
        F.when(varies, intercept).otherwise(mean_y).alias("intercept"),
        F.when(varies, slope).otherwise(F.lit(0.0)).alias("slope"),
    )
    return fitted.withColumn("prediction", F.col("intercept") + F.col("slope") * F.lit(float(at)))


def predict_trend(
    model: DataFrame, keys: tuple[str, ...] = ("series",), xs: Iterable[int] = range(24)
) -> DataFrame:
    """Apply each series' line to every requested x: ``*keys, x, predicted``.

    The x values are generated next to each model row (no join), and the
    prediction is neither rounded nor clamped; a null fit gives null.
    """
    xs = sorted(set(int(v) for v in xs))
    return model.select(*keys, "slope", "intercept", F.explode(F.array(*[F.lit(v) for v in xs])).alias("x")).select(
        *keys, "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("predicted")
    )


def fitted_values(points: DataFrame, model: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Observed and fitted y at every observed point: ``*keys, x, y, fitted``.

    The model has one row per series. The join is left to adaptive execution:
    it becomes a broadcast join when the model's measured size is small, and a
    shuffle join with skew splitting otherwise.
    """
    joined = points.join(model.select(*keys, "slope", "intercept"), list(keys), "left")
    return joined.select(
        *keys, "x", "y", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted")
    )


def series_extent(points: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Smallest and largest x and y per series, each taken independently."""
    return points.groupBy(*keys).agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


def volume_parse_report(series: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Per series: rows, rows with an unusable hour or volume, and usable rows."""
    bad_x, bad_y = F.col("x").isNull(), F.col("y").isNull()
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad_x, 1)).alias("bad_hour"),
        F.count(F.when(bad_y, 1)).alias("bad_volume"),
        F.count(F.when(~bad_x & ~bad_y, 1)).alias("usable"),
    )


def backtest_trend(earlier: DataFrame, later: DataFrame, keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """How far the line through a series' ``earlier`` points is from its ``later`` ones, and how far their mean is.

    Returns ``*keys, train_points, test_points, slope, intercept, trend_error,
    average_error`` for series with both kinds of points; errors are means of
    absolute differences. Where x never varies in the earlier points there is no
    line and no error of it.
    """
    model = fit_trend(earlier, keys).join(earlier.groupBy(*keys).agg(F.avg(F.col("y").cast("double")).alias("_mean")), list(keys))
    # The same volume in the same hour is off by the same amount: it is joined once.
    counted = later.groupBy(*keys, "x", "y").agg(F.count("*").alias("_n"))
    y, n = F.col("y").cast("double"), F.col("_n")
    off_line = F.abs(y - F.col("intercept") - F.col("slope") * F.col("x"))
    return (
        counted.join(model, list(keys))
        .groupBy(*keys, F.col("points").alias("train_points"), "slope", "intercept")
        .agg(
            F.sum(n).alias("test_points"),
            (F.sum(off_line * n) / F.sum(n)).alias("trend_error"),
            (F.sum(F.abs(y - F.col("_mean")) * n) / F.sum(n)).alias("average_error"),
        )
        .select(*keys, "train_points", "test_points", "slope", "intercept", "trend_error", "average_error")
    )


def _weighted(own: Column, own_weight: Column, common: Column, common_weight: int) -> Column:
    """Own values and those expected in general, as one mean."""
    return (own + common * F.lit(common_weight)) / (own_weight + F.lit(common_weight))


def fit_day_shape(points: DataFrame, keys: tuple[str, ...] = ("series",)) -> tuple[DataFrame, DataFrame]:
    """Learn the shape of the day, and how each series and each of its hours departs from it.

    The model is a mean volume per hour of day over all series, times a level
    per series, with a correction for each hour that the series has points for.
    Levels and corrections come from few points at first, so they are drawn
    towards those of all series, less so the more points there are. Returns the
    hourly means (``x, common``, all 24 hours) and the series' forecasts
    (``*keys, x, own``, all 24 hours). Both follow from exact sums, so the same
    points always give the same model.
    """
    exact = F.sum(F.col("y").cast("decimal(19,0)")).cast("double")
    cells = points.groupBy(*keys, "x").agg(F.count("*").alias("n"), exact.alias("total"))
    hours = points.groupBy("x").agg(F.sum(F.col("y").cast("decimal(19,0)")).alias("total"), F.count("*").alias("n"))
    day = points.sparkSession.range(24).select(F.col("id").cast("int").alias("x"))
    # Hours without points get the mean of all, which 24 rows add up to; no points at all forecast 0.
    every = Window.partitionBy()
    overall = F.sum("total").over(every).cast("double") / F.sum("n").over(every)
    common = day.join(hours, "x", "left").select("x", F.coalesce(F.col("total").cast("double") / F.col("n"), overall, F.lit(0.0)).alias("common"))
    expected = F.greatest(F.col("common"), F.lit(1.0))
    placed = cells.join(F.broadcast(common), "x")
    levels = placed.groupBy(*keys).agg(F.sum("total").alias("_total"), F.sum(expected * F.col("n")).alias("_expected"), F.sum("n").alias("_n"))
    # Weighed against as many points of a mean day, on which the level is 1.
    usual = F.col("_expected") / F.col("_n")
    levels = levels.select(*keys, F.greatest((F.col("_total") + usual * SERIES_PRIOR) / (F.col("_expected") + usual * SERIES_PRIOR), F.lit(0.0)).alias("level"))
    hourly = levels.select(*keys, "level", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("x")).join(F.broadcast(common), "x")
    own = _weighted(F.coalesce("total", F.lit(0.0)), F.coalesce("n", F.lit(0)), F.col("level") * F.col("common"), HOUR_PRIOR)
    return common, hourly.join(cells, [*keys, "x"], "left").select(*keys, "x", own.alias("own"))


def forecast_day_shape(points: DataFrame, model: tuple[DataFrame, DataFrame], keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """Add the model's ``forecast`` to every point; a series that the model does not know gets the mean day."""
    common, own = model
    joined = points.join(own, [*keys, "x"], "left").join(F.broadcast(common), "x")
    return joined.select(*points.columns, F.coalesce("own", "common").alias("forecast"))
