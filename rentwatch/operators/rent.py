"""Rent level, rent-per-area, trend and fit analyses over the observation history.

Means and medians skip null rent, and every observation counts (a unit seen on 30 days weighs 30
times). Medians are exact and interpolated (Spark's ``median``); its aggregation buffer holds a
count per distinct rent value and merges map-side, so its size follows the number of distinct
rents in a group, not the number of rows. Approximate variants use ``percentile_approx`` and
``approx_count_distinct`` sketches for histories where even that is too much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Rank accuracy of the quantile sketch: relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
SMALL_BED_CLASSES = [0.0, 1.0, 1.5, 2.0]


def rent_per_sqft(rent="rent", sqft="sqft"):
    """Row ratio rent / area; null when rent is null or the area is 0 or less."""
    r, s = F.col(rent), F.col(sqft)
    return F.when(r.isNotNull() & (s > 0), r / s)


def avg_rent_by_building_beds(snap: DataFrame) -> DataFrame:
    """Mean rent per building and bed class; a group whose rents are all null has null."""
    return snap.groupBy("apartment", "beds").agg(F.avg("rent").alias("avg_rent"))


def avg_rent_small_units(snap: DataFrame) -> DataFrame:
    """Mean snapshot rent of studio to two-bedroom classes with a 95% normal-approximation interval."""
    n = F.count("rent")
    half_width = F.lit(1.96) * F.stddev_samp("rent") / F.sqrt(n)
    return (
        snap.where(F.col("beds").isin(SMALL_BED_CLASSES))
        .groupBy("apartment", "beds")
        .agg(
            n.alias("n"),
            F.avg("rent").alias("avg_rent"),
            F.when(n >= 2, F.avg("rent") - half_width).alias("ci_low"),
            F.when(n >= 2, F.avg("rent") + half_width).alias("ci_high"),
        )
    )


def _mean_median(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(F.avg("rent").alias("avg_rent"), F.median("rent").alias("median_rent"))


def rent_overall(history: DataFrame) -> DataFrame:
    return _mean_median(history)


def rent_by_building(history: DataFrame) -> DataFrame:
    return _mean_median(history, "apartment")


def rent_by_beds(history: DataFrame) -> DataFrame:
    return _mean_median(history, "beds")


def rent_stats_grouping_sets(history: DataFrame) -> DataFrame:
    """Overall, per-building and per-bed-class rent statistics in one aggregation.

    ``GROUPING SETS`` expands each row once per set inside a single scan and shuffle, instead of
    three scans of the history.
    """
    grouped = history.groupingSets([[], ["apartment"], ["beds"]], "apartment", "beds").agg(
        F.grouping_id().alias("gid"),
        F.count("rent").alias("n_rents"),
        F.avg("rent").alias("avg_rent"),
        F.median("rent").alias("median_rent"),
    )
    level = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "apartment").otherwise("beds")
    return grouped.select(level.alias("level"), "apartment", "beds", "n_rents", "avg_rent", "median_rent")


def rent_per_sqft_rows(history: DataFrame) -> DataFrame:
    return history.select("id", "apartment", "beds", rent_per_sqft().alias("rent_per_sqft"))


def rent_per_sqft_by(history: DataFrame, key: str) -> DataFrame:
    """Mean of row ratios (not total rent over total area) per key."""
    return history.groupBy(key).agg(F.avg(rent_per_sqft()).alias("avg_rent_per_sqft"))


def median_rent_over_time(history: DataFrame) -> DataFrame:
    return history.groupBy("retrieved_date").agg(F.median("rent").alias("median_rent"))


def rent_trend(history: DataFrame) -> DataFrame:
    """Daily mean and median per bed class, with the change since the class's previous day.

    The lag window runs over the daily aggregates (one row per day and class).
    """
    daily = _mean_median(history, "retrieved_date", "beds")
    by_beds = Window.partitionBy("beds").orderBy("retrieved_date")
    return (
        daily.withColumn("prev_day", F.lag("retrieved_date").over(by_beds))
        .withColumn("avg_change", F.col("avg_rent") - F.lag("avg_rent").over(by_beds))
        .withColumn("median_change", F.col("median_rent") - F.lag("median_rent").over(by_beds))
        .select("retrieved_date", "beds", "avg_rent", "median_rent", "prev_day", "avg_change", "median_change")
    )


def approx_median_rent_by_building(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return history.groupBy("apartment").agg(
        F.count("rent").alias("n_rents"),
        F.percentile_approx("rent", 0.5, accuracy).alias("approx_median_rent"),
    )


def approx_rent_deciles_by_beds(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles 1..9 of rent per bed class from one quantile sketch per class."""
    probs = F.array(*[F.lit(d / 10) for d in range(1, 10)])
    sketched = (
        history.where(F.col("rent").isNotNull())
        .groupBy("beds")
        .agg(F.percentile_approx("rent", probs, accuracy).alias("values"))
    )
    return sketched.select("beds", F.posexplode("values").alias("pos", "rent_value")).select(
        "beds", (F.col("pos") + 1).cast("int").alias("decile"), "rent_value"
    )


def approx_distinct_units_by_day(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct (apartment, unit) pairs per day, with exact row counts."""
    return history.groupBy("retrieved_date").agg(
        F.approx_count_distinct(F.struct("apartment", "unit"), rsd).alias("approx_units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rent_sqft_fit_by_building(history: DataFrame) -> DataFrame:
    """Least-squares line rent = intercept + slope * sqft per building, with its R squared.

    Built from one-pass moment aggregates (``covar_pop``, ``var_pop``, ``corr``), so it merges
    map-side like a sum. For a line with an intercept, R squared equals the squared correlation.
    """
    fit_rows = history.where(F.col("rent").isNotNull() & (F.col("sqft") > 0))
    stats = fit_rows.groupBy("apartment").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("sqft", "rent").alias("cxy"),
        F.var_pop("sqft").alias("vx"),
        F.var_pop("rent").alias("vy"),
        F.avg("sqft").alias("mx"),
        F.avg("rent").alias("my"),
        F.corr("sqft", "rent").alias("r"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return stats.select(
        "apartment",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("vy") > 0) & slope.isNotNull(), F.col("r") * F.col("r")).alias("r2"),
    )


RECENT_DAYS = 14


def rent_forecast(history: DataFrame, by: str = "apartment", horizon_days: int = 30, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Rent forecast per building (``by='apartment'``) or bed class (``by='beds'``).

    The forecast starts from the group's recent level (mean rent of its rows in the last
    ``recent_days`` observed days) and adds the trend of its daily mean rents, fitted by least
    squares and shrunk by its significance: the weight ``max(0, 1 - 4 / t^2)`` (t the slope's
    t-statistic) keeps a clear trend and drops one that is indistinguishable from noise. The
    trend is projected from the centre of the recent window to ``horizon_days`` after the last
    observed day. Everything is computed from per-day aggregates (one row per group and day).
    """
    daily = (
        history.where(F.col("rent").isNotNull())
        .groupBy(by, "retrieved_date")
        .agg(F.sum("rent").alias("day_sum"), F.count(F.lit(1)).alias("day_rows"))
        .withColumn("day_rent", F.col("day_sum") / F.col("day_rows"))
        .withColumn("t", F.unix_date("retrieved_date").cast("double"))
        .withColumn("last_day", F.max("retrieved_date").over(Window.partitionBy(by)))
    )
    recent = F.col("retrieved_date") > F.date_sub("last_day", recent_days)
    fit = daily.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.first("last_day").alias("last_day"),
        F.covar_pop("t", "day_rent").alias("cty"),
        F.var_pop("t").alias("vt"),
        F.var_pop("day_rent").alias("vy"),
        (F.sum(F.when(recent, F.col("day_sum"))) / F.sum(F.when(recent, F.col("day_rows")))).alias("recent_level"),
        (F.sum(F.when(recent, F.col("t") * F.col("day_rows"))) / F.sum(F.when(recent, F.col("day_rows")))).alias("recent_t"),
    )
    n = F.col("n_days").cast("double")
    slope = F.when((F.col("vt") > 0) & (F.col("n_days") > 2), F.col("cty") / F.col("vt"))
    # Residual variance of the line and the slope's standard error (population moments).
    residual = F.greatest(F.col("vy") - F.col("cty") * F.col("cty") / F.col("vt"), F.lit(0.0)) * n / (n - 2)
    se2 = residual / (n * F.col("vt"))
    t2 = F.when(se2 > 0, slope * slope / se2)
    weight = F.when(slope.isNull(), F.lit(0.0)).when(t2.isNull(), F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - 4 / t2))
    target = F.date_add("last_day", horizon_days)
    step = F.unix_date(target).cast("double") - F.col("recent_t")
    return fit.select(
        F.lit(by).alias("group_by"),
        F.col(by).cast("string").alias("group_key"),
        "n_days",
        "last_day",
        "recent_level",
        F.coalesce(slope, F.lit(0.0)).alias("slope_per_day"),
        weight.alias("trend_weight"),
        target.alias("forecast_date"),
        (F.col("recent_level") + weight * F.coalesce(slope, F.lit(0.0)) * step).alias("forecast_rent"),
    )


def rent_index_by_beds(history: DataFrame, base: float = 100.0) -> DataFrame:
    """Same-unit rent index per bed class, free of changes in which units are listed.

    Each unit contributes one priced rent per capture day (its last run that day). On every day
    a unit is priced again, its log change since its previous priced day is a pair; a class's
    daily mean log change over its pairs is chained into an index that starts at ``base``. Only
    the per-unit lag window touches row-level data, partitioned by unit.
    """
    order = F.struct("retrieved", "rent")
    unit_day = (
        history.where(F.col("rent").isNotNull() & (F.col("rent") > 0))
        .groupBy("apartment", "unit", "retrieved_date")
        .agg(F.max_by("rent", order).alias("day_rent"), F.max_by("beds", order).alias("beds"))
    )
    by_unit = Window.partitionBy("apartment", "unit").orderBy("retrieved_date")
    changes = unit_day.withColumn("log_change", F.log(F.col("day_rent") / F.lag("day_rent").over(by_unit)))
    daily = changes.groupBy("beds", "retrieved_date").agg(
        F.count("log_change").alias("n_pairs"), F.avg("log_change").alias("mean_log_change")
    )
    running = Window.partitionBy("beds").orderBy("retrieved_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "beds",
        "retrieved_date",
        "n_pairs",
        "mean_log_change",
        (F.lit(base) * F.exp(F.sum(F.coalesce("mean_log_change", F.lit(0.0))).over(running))).alias("rent_index"),
    )
