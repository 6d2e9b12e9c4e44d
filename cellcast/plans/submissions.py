"""Prediction files: clipping, template alignment, output checks and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.checks import (
    OUTPUT_COLUMNS,
    align_to_template as align,
    clip_unit,
    output_checks,
    repeated_keys,
)
from cellcast.session import new_work_dir
from cellcast.sources.observations import read_submissions, read_template


class ChecksFailed(RuntimeError):
    """Raised when a prediction set fails an output check; nothing is written."""


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction clipped to [0, 1], missing kept missing."""
    subs = read_submissions(spark, data_dir)
    return subs.select("run", "Index", clip_unit(F.col("demand")).alias("demand"))


CLIP_PREDICTIONS_SQL = """
SELECT run, Index, CASE WHEN demand IS NULL OR isnan(demand) THEN NULL
  WHEN demand < 0 THEN 0.0 WHEN demand > 1 THEN 1.0 ELSE demand END AS demand FROM submissions
"""


def align_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run without repeated Index laid out on the template, in position order."""
    return align(read_submissions(spark, data_dir), read_template(spark, data_dir), by=["run"])


ALIGN_TO_TEMPLATE_SQL = """
WITH good AS (SELECT run FROM submissions GROUP BY run HAVING count(*) = count(DISTINCT Index))
SELECT g.run, t.position, t.Index, CASE WHEN isnan(s.demand) THEN NULL ELSE s.demand END AS demand
FROM good g CROSS JOIN submission_template t LEFT JOIN submissions s ON s.run = g.run AND s.Index = t.Index
"""


def submission_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four output checks per stored run, before clipping or alignment."""
    subs = read_submissions(spark, data_dir)
    tmpl = read_template(spark, data_dir)
    n_t = tmpl.agg(F.count(F.lit(1)).alias("n_t"))
    per_run = subs.groupBy("run").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("demand").isNull() | F.isnan("demand")).alias("nulls"),
    )
    counts = subs.groupBy("run", "Index").agg(F.count(F.lit(1)).alias("n"))
    tkeys = tmpl.select("Index").distinct().withColumn("_in_t", F.lit(True))
    n_keys = tkeys.agg(F.count(F.lit(1)).alias("n_keys"))
    # Template keys a run holds once or more; absent = template keys - held.
    matched = counts.join(tkeys, "Index", "left")
    cover = matched.groupBy("run").agg(
        F.count_if(F.col("_in_t").isNotNull()).alias("held"),
        F.count_if(F.col("_in_t").isNotNull() & (F.col("n") > 1)).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("_in_t").isNull(), F.col("n"))), F.lit(0)).alias("extra"),
    ).crossJoin(F.broadcast(n_keys)).withColumn("absent", F.col("n_keys") - F.col("held"))
    s = per_run.join(cover, "run").crossJoin(F.broadcast(n_t))
    misalign = F.col("absent") + F.col("repeated") + F.col("extra")
    out = s.select(
        "run",
        F.explode(F.array(
            F.struct(F.lit("row_count").alias("check"), F.col("rows").cast("long").alias("observed"), F.col("n_t").cast("long").alias("expected")),
            F.struct(F.lit("no_nulls").alias("check"), F.col("nulls").cast("long").alias("observed"), F.lit(0).cast("long").alias("expected")),
            F.struct(F.lit("key_alignment").alias("check"), misalign.cast("long").alias("observed"), F.lit(0).cast("long").alias("expected")),
            F.struct(F.lit("columns").alias("check"), F.lit(len(OUTPUT_COLUMNS)).cast("long").alias("observed"), F.lit(2).cast("long").alias("expected")),
        )).alias("c"),
    )
    return out.select(
        "run", "c.check", (F.col("c.observed") == F.col("c.expected")).alias("passed"), "c.observed", "c.expected"
    )


SUBMISSION_QA_SQL = """
WITH nt AS (SELECT count(*) AS n FROM submission_template),
c AS (SELECT run, Index, count(*) AS n FROM submissions GROUP BY ALL),
r AS (SELECT run, count(*) AS rows, count(*) FILTER (WHERE demand IS NULL OR isnan(demand)) AS nulls FROM submissions GROUP BY run),
k AS (SELECT r.run,
  (SELECT count(*) FROM submission_template t WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.run = r.run AND c.Index = t.Index))
  + (SELECT count(*) FROM submission_template t JOIN c ON c.run = r.run AND c.Index = t.Index WHERE c.n > 1)
  + (SELECT coalesce(sum(n), 0) FROM c WHERE c.run = r.run AND c.Index NOT IN (SELECT Index FROM submission_template)) AS mis
  FROM r),
o AS (SELECT r.run, 'row_count' AS "check", r.rows AS observed, nt.n AS expected FROM r, nt
  UNION ALL SELECT run, 'no_nulls', nulls, 0 FROM r
  UNION ALL SELECT run, 'key_alignment', mis, 0 FROM k
  UNION ALL SELECT run, 'columns', 2, 2 FROM r)
SELECT run, "check", observed = expected AS passed, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected FROM o
"""


def write_prediction_file(aligned: DataFrame, template: DataFrame, out_path: str,
                          single_file: bool = True) -> DataFrame:
    """Check an aligned (position, Index, demand) table and write all of it but position as an ordered CSV.

    The sort is distributed (range partitioning); ``single_file`` then funnels
    the ordered partitions through one writer task to produce one file, as a
    prediction file requires.  With ``single_file=False`` the part files are
    written in parallel and their names follow position order.  Raises
    ChecksFailed (writing nothing) when a check fails, and never replaces an
    existing ``out_path``.  Returns the report.
    """
    written = [c for c in aligned.columns if c != "position"]
    report = output_checks(aligned, template, written).cache()
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise ChecksFailed("output checks failed: " + ", ".join(f"{r.check}={r.observed}" for r in failed))
    ordered = aligned.orderBy("position").select(written)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.option("header", True).csv(out_path)
    return report


def prediction_export(spark: SparkSession, data_dir: str, out_path: str | None = None, run: str = "ensemble_v1") -> DataFrame:
    """Clip, align, check and write one run's predictions in template order."""
    subs = read_submissions(spark, data_dir).where(F.col("run") == run)
    if repeated_keys(subs).limit(1).count() > 0:
        raise ChecksFailed(f"run {run} holds some Index more than once")
    tmpl = read_template(spark, data_dir)
    clipped = subs.select("Index", clip_unit(F.col("demand")).alias("demand"))
    aligned = align(clipped, tmpl)
    out_path = out_path or new_work_dir(spark, "prediction_export") + "/predictions"
    write_prediction_file(aligned, tmpl, out_path)
    return aligned.select("position", "Index", "demand")


PREDICTION_EXPORT_SQL = """
SELECT t.position, t.Index, CASE WHEN s.demand IS NULL OR isnan(s.demand) THEN NULL
  WHEN s.demand < 0 THEN 0.0 WHEN s.demand > 1 THEN 1.0 ELSE s.demand END AS demand
FROM submission_template t LEFT JOIN (SELECT * FROM submissions WHERE run = 'ensemble_v1') s ON s.Index = t.Index
"""
