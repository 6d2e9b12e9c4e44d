"""How much each attribute of an observation raises or lowers demand, the others held equal."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import day_of_week
from cellcast.functions.text import clean_category, flag_to_int, to_number
from cellcast.operators.encoding import exact_median
from cellcast.plans.common import with_clock
from cellcast.session import new_work_dir
from cellcast.sources.observations import read_train

FLAGS = ("LargeVehicles", "Landmarks")
DIRECT_TERMS = 4000  # the normal equations are solved directly up to so many terms, else step by step


def row_terms() -> Column:
    """The terms that an observation has, as an array of texts such as 'RoadType=Street'."""
    values = {
        "RoadType": clean_category(F.col("RoadType")), "Weather": clean_category(F.col("Weather")),
        "hour": F.col("hour"), "day_of_week": day_of_week(F.col("day")), "lanes": F.col("lanes"),
    }
    named = [F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in values.items()]
    return F.array_compact(F.array(*named, *[F.when(flag_to_int(F.col(c)) == 1, F.lit(c)) for c in FLAGS]))


def effects(train: DataFrame, direct_terms: int = DIRECT_TERMS) -> DataFrame:
    """(term, rows, effect): ridge regression of finite demand on all terms and the temperature.

    The sum of squared errors plus the sum of squared effects is smallest; the
    intercept is free.  A missing or infinite temperature becomes the median.
    The fit adds up products of terms in one pass (or, with very many terms,
    gradients in several), so only terms reach the driver, never rows.
    """
    spark = train.sparkSession
    finite = F.abs("demand") < float("inf")
    used = with_clock(train).where(finite).select("demand", row_terms().alias("terms"), to_number(F.col("Temperature")).alias("degrees"))
    used = used.withColumn("degrees", F.when(F.abs("degrees") < float("inf"), F.col("degrees")))
    path = new_work_dir(spark, "effect_terms")
    used.write.parquet(path)
    used = spark.read.parquet(path)
    rows = used.count()
    if not rows:
        return spark.createDataFrame([], "term string, rows long, effect double")
    counts = dict.fromkeys(FLAGS, 0) | {r["term"]: r["count"] for r in used.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    # A term of all rows or of none cannot be told from the intercept; its effect is 0.
    telling = sorted(t for t, n in counts.items() if 0 < n < rows)
    median = exact_median(used, "degrees").first()["median"] or 0.0
    filled = used.withColumn("degrees", F.coalesce("degrees", F.lit(median)))
    low, high = filled.agg(F.min("degrees"), F.max("degrees")).first()
    # Distances from the median keep the sums of products small.
    filled = filled.withColumn("degrees", F.col("degrees") - F.lit(median))
    inputs = ["degrees"] if low < high else []
    if telling:
        filled = CountVectorizerModel.from_vocabulary(telling, "terms", "found").transform(filled)
        inputs.append("found")
    found = {}
    if inputs:
        vectors = VectorAssembler(inputCols=inputs, outputCol="features").transform(filled)
        # The learner minimises half the mean squared error plus half of regParam times the squared
        # effects, with regParam taken in standard deviations of demand.
        solver, spread = ("normal", F.stddev_pop) if len(telling) <= direct_terms else ("l-bfgs", F.stddev_samp)
        unit = used.agg(spread("demand")).first()[0]
        line = LinearRegression(
            labelCol="demand", regParam=unit / rows, standardization=False, solver=solver, tol=1e-14, maxIter=1000
        ).fit(vectors)
        found = dict(zip((["Temperature"] if low < high else []) + telling, line.coefficients.toArray().tolist()))
        intercept = line.intercept - median * found.get("Temperature", 0.0)
    else:
        intercept = filled.agg(F.avg("demand")).first()[0]
    results = [("intercept", rows, intercept), ("Temperature", rows, found.get("Temperature", 0.0))]
    results += [(t, n, found.get(t, 0.0)) for t, n in counts.items()]
    return spark.createDataFrame(results, "term string, rows long, effect double")


def demand_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect on demand of each road, infrastructure, weather and time attribute."""
    return effects(read_train(spark, data_dir))
