"""Target statistics per cell, per cell and hour, globally and out of fold.

All statistics are one grouped aggregation with map-side partial
aggregation, so a hot cell costs no more than any other.  Rows receive them
through left equi-joins on the raw key (a null key matches nothing); global
fallbacks are one-row tables cross-joined by broadcast.  Demand that is NaN
counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NFOLDS = 5


def target(col: str = "demand") -> Column:
    """The target with NaN turned into null."""
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def cell_stats(train: DataFrame, key: str = "geohash") -> DataFrame:
    """(key, mean, std, count) of the non-null target per non-null key."""
    return (
        train.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.avg(target()).alias("mean"),
            F.stddev_samp(target()).alias("std"),
            F.count(target()).alias("count"),
        )
    )


def global_stats(train: DataFrame) -> DataFrame:
    """One row (rows, mean, std) over all non-null target values."""
    return train.agg(
        F.count(target()).alias("rows"),
        F.avg(target()).alias("mean"),
        F.stddev_samp(target()).alias("std"),
    )


def moments(train: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, count, mean, m2) of the non-null target, from which ``pooled`` gives coarser groups; m2 is the sum of squared deviations."""
    y = target()
    return train.groupBy(*keys).agg(
        F.count(y).alias("count"), F.avg(y).alias("mean"), (F.var_pop(y) * F.count(y)).alias("m2"),
    )


def pooled(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, count, mean, std) of the groups that ``moments`` rows belong to; without keys, one row."""
    n, mean = F.col("count"), F.col("mean")
    whole = parts.groupBy(*keys).agg(F.sum("count").alias("_n"), F.sum(n * mean).alias("_sum")).withColumn("_mean", F.try_divide("_sum", "_n"))
    parts = parts.join(whole, keys) if keys else parts.crossJoin(F.broadcast(whole))
    squares = F.sum(F.col("m2") + n * (mean - F.col("_mean")) ** 2)
    return parts.groupBy(*keys).agg(F.first("_n").alias("count"), F.first("_mean").alias("mean"), squares.alias("_m2")).select(
        *keys, "count", "mean", F.when(n > 1, F.sqrt(F.col("_m2") / (n - 1))).alias("std")
    )


def cell_hour_profile(train: DataFrame, key: str = "geohash", hour: str = "hour") -> DataFrame:
    """(key, hour, mean, rows) per non-null (key, hour) of train rows."""
    return (
        train.where(F.col(key).isNotNull() & F.col(hour).isNotNull())
        .groupBy(key, hour)
        .agg(F.avg(target()).alias("mean"), F.count(target()).alias("rows"))
    )


def target_encode(rows: DataFrame, train: DataFrame, key: str = "geohash") -> DataFrame:
    """Attach geohash_demand_mean/std/count with global mean/std/0 fallbacks."""
    stats = cell_stats(train, key).select(
        F.col(key).alias("_k"), "mean", "std", "count"
    )
    g = global_stats(train).select(F.col("mean").alias("_gmean"), F.col("std").alias("_gstd"))
    out = rows.join(stats, rows[key] == stats["_k"], "left").crossJoin(F.broadcast(g))
    return out.select(
        *rows.columns,
        F.coalesce("mean", "_gmean").alias("geohash_demand_mean"),
        F.coalesce("std", "_gstd").alias("geohash_demand_std"),
        F.coalesce("count", F.lit(0)).cast("long").alias("geohash_count"),
    )


def target_encode_composite(
    rows: DataFrame, train: DataFrame, key: str = "geohash", hour: str = "hour",
    out_col: str = "geo_hour_demand_mean",
) -> DataFrame:
    """Attach the (key, hour) mean target, falling back to the global mean."""
    prof = cell_hour_profile(train, key, hour).select(
        F.col(key).alias("_k"), F.col(hour).alias("_h"), F.col("mean").alias("_m")
    )
    g = global_stats(train).select(F.col("mean").alias("_gmean"))
    cond = (rows[key] == prof["_k"]) & (rows[hour] == prof["_h"])
    out = rows.join(prof, cond, "left").crossJoin(F.broadcast(g))
    return out.select(*rows.columns, F.coalesce("_m", "_gmean").alias(out_col))


def fold_means(train: DataFrame, keys: list[str], fold: str = "fold") -> DataFrame:
    """One row per key with its mean target outside each fold, and over all rows.

    Returns the keys, ``outside`` (an array: element k is the mean over the
    other folds, null if they hold no target) and ``overall``.  Each mean adds
    up the sums of the other folds and never subtracts its own, so a fold's
    labels cannot reach its own element.  Without keys there is a single row.
    """
    y, folds = target(), range(1, NFOLDS + 1)
    sums = [F.coalesce(F.sum(F.when(F.col(fold) == k, y)), F.lit(0.0)) for k in folds]
    counts = [F.count(F.when(F.col(fold) == k, y)) for k in folds]
    groups = train.groupBy(*keys).agg(F.array(*sums).alias("_s"), F.array(*counts).alias("_c"))

    def mean(kept: list[int]) -> Column:
        s, c = (sum((F.col(a)[k - 1] for k in kept[1:]), F.col(a)[kept[0] - 1]) for a in ("_s", "_c"))
        return F.try_divide(s, c)

    outside = F.array(*[mean([j for j in folds if j != k]) for k in folds])
    return groups.select(*keys, outside.alias("outside"), mean(list(folds)).alias("overall"))


def out_of_fold_mean(
    rows: DataFrame, train: DataFrame, keys: list[str], out_col: str, fold: str = "fold",
) -> DataFrame:
    """Leak-free mean target per key.

    A row in fold k gets the mean over train rows with the same keys outside
    fold k, else the mean of all train rows outside fold k.  Rows with a null
    fold (test rows) get the mean of all their key's train rows, else the
    global mean.  One aggregation and one join serve every fold.
    """
    known = train
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    per_key = fold_means(known, keys, fold).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("outside").alias("_outside"), F.col("overall").alias("_overall")
    )
    everywhere = fold_means(train, [], fold).select(F.col("outside").alias("_outside_all"), F.col("overall").alias("_overall_all"))
    same = [rows[k] == per_key[f"_k_{k}"] for k in keys]
    out = rows.join(per_key, same, "left").crossJoin(F.broadcast(everywhere))
    value = F.when(F.col(fold).isNull(), F.coalesce("_overall", "_overall_all")).otherwise(
        F.coalesce(F.get("_outside", F.col(fold) - 1), F.get("_outside_all", F.col(fold) - 1))
    )
    return out.select(*rows.columns, value.alias(out_col))
