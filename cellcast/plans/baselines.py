"""Folds, group-mean stand-in predictors, blends and their scores.

The stand-in predictor is the cell-hour mean: mean non-null demand of the
fitting rows with the same raw geohash and hour, else their global mean.
Out-of-fold versions come from one aggregation by (geohash, hour, fold):
subtracting a fold's sums from the key totals gives the mean without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import target_stats as ts
from cellcast.operators.checks import clip_unit
from cellcast.operators.folds import NFOLDS, fold_of
from cellcast.operators.metrics import r2_table
from cellcast.operators.ranking import quantiles
from cellcast.operators.versions import current_versions
from cellcast.plans.common import sql_hour, with_clock
from cellcast.plans.profiles import SQL_FOLD, Y
from cellcast.sources.observations import read_feed, read_test, read_train


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1..5 and stored row count per distinct training Index."""
    train = read_train(spark, data_dir)
    return train.groupBy("Index").agg(F.count(F.lit(1)).alias("rows")).select(
        "Index", fold_of(F.col("Index")).alias("fold"), "rows"
    )


KFOLD_ASSIGN_SQL = f"SELECT Index, {SQL_FOLD} AS fold, count(*) AS rows FROM demand_train GROUP BY Index"


def train_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clock(read_train(spark, data_dir)).withColumn("fold", fold_of(F.col("Index")))


def oof_cell_hour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null-demand train row predicted by the out-of-fold cell-hour mean."""
    train = train_with_folds(spark, data_dir)
    scored = train.where(ts.target().isNotNull()).select("Index", "geohash", "hour", "fold", "demand")
    return ts.out_of_fold_mean(scored, train, ["geohash", "hour"], "prediction")


def r2_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """R^2 of the out-of-fold cell-hour stand-in, per fold."""
    t = r2_table(oof_cell_hour_predictions(spark, data_dir))
    return t.where(F.col("fold") > 0).select("fold", "rows", "sse", "sst", "r2")


def r2_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """R^2 of the out-of-fold cell-hour stand-in over all pooled rows."""
    t = r2_table(oof_cell_hour_predictions(spark, data_dir), fold=None)
    return t.select("rows", "sse", "sst", "r2")


def scaled_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 score of the stand-in's R^2 per fold and pooled (fold 0)."""
    return r2_table(oof_cell_hour_predictions(spark, data_dir)).select("fold", "r2", "score")


_SQL_OOF_PRED = f"""
t AS (SELECT geohash AS g, {sql_hour('timestamp')} AS h, {SQL_FOLD} AS fold, {Y} AS y FROM demand_train),
kf AS (SELECT g, h, fold, sum(y) AS s, count(y) AS c FROM t WHERE g IS NOT NULL AND h IS NOT NULL GROUP BY ALL),
kt AS (SELECT g, h, sum(s) AS S, sum(c) AS C FROM kf GROUP BY ALL),
ft AS (SELECT fold, sum(y) AS s, count(y) AS c FROM t GROUP BY fold),
gt AS (SELECT sum(s) AS S, sum(c) AS C FROM ft),
p AS (SELECT t.fold, t.y, coalesce(CASE WHEN kt.C - kf.c > 0 THEN (kt.S - kf.s) / (kt.C - kf.c) END,
                             (gt.S - ft.s) / (gt.C - ft.c)) AS pred
      FROM t LEFT JOIN kt ON t.g = kt.g AND t.h = kt.h LEFT JOIN kf ON t.g = kf.g AND t.h = kf.h AND t.fold = kf.fold
      JOIN ft ON t.fold = ft.fold CROSS JOIN gt WHERE t.y IS NOT NULL),
a AS (SELECT fold, count(*) AS rows, sum((y - pred) * (y - pred)) AS sse, var_pop(y) * count(*) AS sst FROM p GROUP BY fold
      UNION ALL SELECT 0, count(*), sum((y - pred) * (y - pred)), var_pop(y) * count(*) FROM p),
r AS (SELECT CAST(fold AS INT) AS fold, rows, sse, sst,
      CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2 FROM a)
"""

R2_BY_FOLD_SQL = f"WITH {_SQL_OOF_PRED} SELECT fold, rows, sse, sst, r2 FROM r WHERE fold > 0"
R2_OVERALL_SQL = f"WITH {_SQL_OOF_PRED} SELECT rows, sse, sst, r2 FROM r WHERE fold = 0"
SCALED_SCORE_SQL = f"WITH {_SQL_OOF_PRED} SELECT fold, r2, greatest(0.0, 100 * r2) AS score FROM r"


def distinct_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clock(read_test(spark, data_dir)).dropDuplicates(["Index"])


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over k of the cell-hour stand-in fitted without fold k, per test Index."""
    train = train_with_folds(spark, data_dir)
    y = ts.target()
    keyed = train.where(F.col("geohash").isNotNull() & F.col("hour").isNotNull())
    per_fold = keyed.groupBy("geohash", "hour", "fold").agg(F.sum(y).alias("s"), F.count(y).alias("c"))
    totals = per_fold.groupBy("geohash", "hour").agg(F.sum("s").alias("tot_s"), F.sum("c").alias("tot_c"))
    fold_tot = train.groupBy("fold").agg(F.sum(y).alias("fs"), F.count(y).alias("fc"))
    grand = fold_tot.agg(F.sum("fs").alias("gs"), F.sum("fc").alias("gc"))
    # NFOLDS rows: each fold's out-of-fold global mean.
    folds = spark.range(1, NFOLDS + 1).select(F.col("id").cast("int").alias("fold"))
    glob = (
        folds.join(fold_tot, "fold", "left").crossJoin(grand)
        .select("fold", F.try_divide(F.col("gs") - F.coalesce("fs", F.lit(0.0)), F.col("gc") - F.coalesce("fc", F.lit(0))).alias("g_k"))
    )
    # Each key once per fold k (a fixed NFOLDS copies), then its sums without k.
    per_key = (
        totals.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(NFOLDS))))
        .join(F.broadcast(glob), "fold")
        .join(per_fold, ["geohash", "hour", "fold"], "left")
        .select(
            "geohash", "hour",
            F.coalesce(
                F.when(F.col("tot_c") - F.coalesce("c", F.lit(0)) > 0,
                       (F.col("tot_s") - F.coalesce("s", F.lit(0.0))) / (F.col("tot_c") - F.coalesce("c", F.lit(0)))),
                F.col("g_k"),
            ).alias("p_k"),
        )
        .groupBy("geohash", "hour").agg(F.avg("p_k").alias("forecast_key"))
    )
    fallback = glob.agg(F.avg("g_k").alias("forecast_fallback"))
    test = distinct_test(spark, data_dir).select("Index", "geohash", "hour")
    out = test.join(per_key, ["geohash", "hour"], "left").crossJoin(F.broadcast(fallback))
    return out.select("Index", F.coalesce("forecast_key", "forecast_fallback").alias("forecast"))


FOLD_AVERAGE_SQL = f"""
WITH t AS (SELECT geohash AS g, {sql_hour('timestamp')} AS h, {SQL_FOLD} AS fold, {Y} AS y FROM demand_train),
ks AS (SELECT DISTINCT g, h FROM t WHERE g IS NOT NULL AND h IS NOT NULL),
f AS (SELECT * FROM range(1, 6) r(k)),
pk AS (SELECT ks.g, ks.h, f.k,
         coalesce((SELECT avg(y) FROM t WHERE t.g = ks.g AND t.h = ks.h AND t.fold <> f.k),
                  (SELECT avg(y) FROM t WHERE t.fold <> f.k)) AS p FROM ks, f),
fk AS (SELECT k, (SELECT avg(y) FROM t WHERE t.fold <> f.k) AS p FROM f),
pm AS (SELECT g, h, avg(p) AS p FROM pk GROUP BY g, h),
te AS (SELECT DISTINCT Index, geohash AS g, {sql_hour('timestamp')} AS h FROM demand_test)
SELECT Index, coalesce(pm.p, (SELECT avg(p) FROM fk)) AS forecast FROM te LEFT JOIN pm ON te.g = pm.g AND te.h = pm.h
"""


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.45 cell mean + 0.45 cell-hour mean + 0.10 global mean per test Index."""
    train = with_clock(read_train(spark, data_dir))
    test = distinct_test(spark, data_dir).select("Index", "geohash", "hour")
    m1 = ts.target_encode(test, train).select("Index", F.col("geohash_demand_mean").alias("m1"))
    m2 = ts.target_encode_composite(test, train, out_col="m2").select("Index", "m2")
    m3 = ts.global_stats(train).select(F.col("mean").alias("m3"))
    out = m1.join(m2, "Index").crossJoin(F.broadcast(m3))
    return out.select(
        "Index", "m1", "m2", "m3",
        (F.lit(0.45) * F.col("m1") + F.lit(0.45) * F.col("m2") + F.lit(0.10) * F.col("m3")).alias("blend"),
    )


_SQL_BASE = f"""
g AS (SELECT avg({Y}) AS m FROM demand_train),
cm AS (SELECT geohash, avg({Y}) AS m FROM demand_train WHERE geohash IS NOT NULL GROUP BY geohash),
ch AS (SELECT geohash, {sql_hour('timestamp')} AS hour, avg({Y}) AS m FROM demand_train
       WHERE geohash IS NOT NULL AND {sql_hour('timestamp')} IS NOT NULL GROUP BY ALL),
te AS (SELECT DISTINCT Index, geohash, {sql_hour('timestamp')} AS hour FROM demand_test)
"""

WEIGHTED_BLEND_SQL = f"""
WITH {_SQL_BASE}
SELECT te.Index, coalesce(cm.m, g.m) AS m1, coalesce(ch.m, g.m) AS m2, g.m AS m3,
  0.45 * coalesce(cm.m, g.m) + 0.45 * coalesce(ch.m, g.m) + 0.10 * g.m AS blend
FROM te LEFT JOIN cm ON te.geohash = cm.geohash LEFT JOIN ch ON te.geohash = ch.geohash AND te.hour = ch.hour
CROSS JOIN g
"""


def cell_hour_baseline(rows: DataFrame, train: DataFrame, clip: bool = True,
                       profile: DataFrame | None = None, overall: DataFrame | None = None) -> DataFrame:
    """Attach ``baseline`` (cell-hour train mean, else global) and ``fallback``.

    ``profile`` (geohash, hour, mean) and ``overall`` (mean) may be passed
    precomputed, e.g. stored tables; by default they come from ``train``.
    """
    if profile is None:
        profile = ts.cell_hour_profile(train).where(F.col("mean").isNotNull())
    if overall is None:
        overall = ts.global_stats(train)
    prof = profile.select(F.col("geohash").alias("_g"), F.col("hour").alias("_h"), F.col("mean").alias("_m"))
    g = overall.select(F.col("mean").alias("_gm"))
    out = rows.join(prof, (rows["geohash"] == prof["_g"]) & (rows["hour"] == prof["_h"]), "left").crossJoin(F.broadcast(g))
    value = F.coalesce("_m", "_gm")
    return out.select(
        *rows.columns,
        (clip_unit(value) if clip else value).alias("baseline"),
        F.col("_m").isNull().alias("fallback"),
    )


def cell_hour_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test demand forecast as the train cell-hour mean (else global), clipped."""
    test = distinct_test(spark, data_dir).select("Index", "geohash", "hour")
    out = cell_hour_baseline(test, with_clock(read_train(spark, data_dir)))
    return out.select("Index", F.col("baseline").alias("demand"), "fallback")


CELL_HOUR_BASELINE_FORECAST_SQL = f"""
WITH {_SQL_BASE}
SELECT te.Index, least(1.0, greatest(0.0, coalesce(ch.m, g.m))) AS demand, ch.m IS NULL AS fallback
FROM te LEFT JOIN ch ON te.geohash = ch.geohash AND te.hour = ch.hour CROSS JOIN g
"""


BAND = {"low": 0.1, "high": 0.9}


def cell_hour_forecast_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test demand forecast with the 10-90% band of the residuals of its cell and hour.

    A residual is a training value minus the mean of its group's other values.
    A group of one takes the residuals of all groups, and a forecast without a
    group the spread of all values.
    """
    train = with_clock(read_train(spark, data_dir))
    values = train.select("geohash", "hour", ts.target().alias("y")).where("y is not null")
    groups = values.where("geohash is not null and hour is not null").groupBy("geohash", "hour").agg(
        F.sum("y").alias("total"), F.count(F.lit(1)).alias("n")
    )
    residuals = values.join(groups.where("n > 1"), ["geohash", "hour"]).select(
        "geohash", "hour", (F.col("y") - (F.col("total") - F.col("y")) / (F.col("n") - 1)).alias("residual")
    )

    def band(rows: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
        return quantiles(rows, keys, column, BAND).select(*keys, F.struct("values", *BAND).alias(name))

    rows = cell_hour_baseline(distinct_test(spark, data_dir).select("Index", "geohash", "hour"), train, clip=False)
    rows = rows.join(band(residuals, ["geohash", "hour"], "residual", "own"), ["geohash", "hour"], "left")
    for one_row in (band(residuals, [], "residual", "any"), band(values, [], "y", "spread")):
        rows = rows.crossJoin(F.broadcast(one_row))
    around = F.when(F.col("fallback"), F.struct("spread.values", *[(F.col(f"spread.{b}") - F.col("baseline")).alias(b) for b in BAND]))
    rows = rows.withColumn("around", around.otherwise(F.coalesce("own", "any")))
    lower, upper = (F.col("baseline") + F.col(f"around.{b}") for b in BAND)
    return rows.select(
        "Index", clip_unit(F.col("baseline")).alias("forecast"), clip_unit(lower).alias("lower"), clip_unit(upper).alias("upper"),
        F.col("around.values").alias("residuals"), "fallback",
    )


CELL_HOUR_FORECAST_INTERVAL_SQL = f"""
WITH {_SQL_BASE},
v AS (SELECT geohash, {sql_hour('timestamp')} AS hour, {Y} AS y FROM demand_train WHERE {Y} IS NOT NULL),
r AS (SELECT geohash, hour, y - (sum(y) OVER w - y) / (count(*) OVER w - 1) AS e FROM v
      WHERE geohash IS NOT NULL AND hour IS NOT NULL
      WINDOW w AS (PARTITION BY geohash, hour) QUALIFY count(*) OVER w > 1),
own AS (SELECT geohash, hour, count(*) AS n, quantile_cont(e, 0.1) AS lo, quantile_cont(e, 0.9) AS hi FROM r GROUP BY ALL),
every AS (SELECT count(*) AS n, quantile_cont(e, 0.1) AS lo, quantile_cont(e, 0.9) AS hi FROM r),
spread AS (SELECT count(*) AS n, quantile_cont(y, 0.1) AS lo, quantile_cont(y, 0.9) AS hi FROM v),
f AS (SELECT te.Index, coalesce(ch.m, g.m) AS m, ch.m IS NULL AS fallback,
      CASE WHEN ch.m IS NULL THEN spread.n ELSE coalesce(own.n, every.n) END AS n,
      CASE WHEN ch.m IS NULL THEN spread.lo - g.m ELSE coalesce(own.lo, every.lo) END AS lo,
      CASE WHEN ch.m IS NULL THEN spread.hi - g.m ELSE coalesce(own.hi, every.hi) END AS hi
      FROM te LEFT JOIN ch ON te.geohash = ch.geohash AND te.hour = ch.hour
      LEFT JOIN own ON te.geohash = own.geohash AND te.hour = own.hour CROSS JOIN g CROSS JOIN every CROSS JOIN spread)
SELECT Index, least(1.0, greatest(0.0, m)) AS forecast, least(1.0, greatest(0.0, m + lo)) AS lower,
  least(1.0, greatest(0.0, m + hi)) AS upper, n AS residuals, fallback FROM f
"""


def forecast_error_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute error and bias of the unclipped cell-hour baseline on current feed versions."""
    cur = with_clock(current_versions(read_feed(spark, data_dir)))
    obs = cur.where(F.col("geohash").isNotNull() & ts.target().isNotNull())
    scored = cell_hour_baseline(obs.select("geohash", "hour", "demand"), with_clock(read_train(spark, data_dir)), clip=False)
    err = F.col("baseline") - F.col("demand")
    return scored.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mean_abs_error"), F.avg(err).alias("bias")
    )


FORECAST_ERROR_BY_CELL_SQL = f"""
WITH {_SQL_BASE},
cur AS (SELECT * FROM observation_feed QUALIFY row_number() OVER (PARTITION BY Index ORDER BY received_at DESC, msg_id DESC) = 1),
o AS (SELECT geohash, {sql_hour('timestamp')} AS hour, demand FROM cur WHERE geohash IS NOT NULL AND {Y} IS NOT NULL),
s AS (SELECT o.geohash, coalesce(ch.m, g.m) - o.demand AS e FROM o
      LEFT JOIN ch ON o.geohash = ch.geohash AND o.hour = ch.hour CROSS JOIN g)
SELECT geohash, count(*) AS rows, avg(abs(e)) AS mean_abs_error, avg(e) AS bias FROM s GROUP BY geohash
"""
