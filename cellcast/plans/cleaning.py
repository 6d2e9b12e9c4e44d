"""Row-wise cleaning and categorical encoding of the observation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions.text import clean_category, flag_to_int, to_number
from cellcast.operators.encoding import (
    approx_median,
    exact_median,
    fill_with_scalar,
    fit_one_hot_vocabulary,
    one_hot_columns,
    rank_distinct,
)
from cellcast.plans.common import SQL_ROWS, observation_rows, sql_clean
from cellcast.sources.observations import (
    read_raw_observations,
    read_test,
    read_train,
    stack_splits,
    unstack_splits,
)


def binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """LargeVehicles and Landmarks as 0/1 integers per stored row."""
    rows = observation_rows(spark, data_dir)
    return rows.select(
        "split", "Index",
        flag_to_int(F.col("LargeVehicles")).alias("LargeVehicles"),
        flag_to_int(F.col("Landmarks")).alias("Landmarks"),
    )


def _sql_flag(c: str) -> str:
    from cellcast.plans.common import sql_strip

    return f"CASE WHEN lower({sql_strip(c)}) IN ('true', 'yes', 'allowed', '1') THEN 1 ELSE 0 END"


BINARY_FLAGS_SQL = f"""
SELECT split, Index, {_sql_flag('LargeVehicles')} AS LargeVehicles, {_sql_flag('Landmarks')} AS Landmarks
FROM ({SQL_ROWS}) r
"""


def category_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped RoadType/Weather text, case kept, null as 'nan'."""
    rows = observation_rows(spark, data_dir)
    return rows.select(
        "split", "Index",
        clean_category(F.col("RoadType")).alias("RoadType_raw"),
        clean_category(F.col("Weather")).alias("Weather_raw"),
    )


CATEGORY_CLEAN_SQL = f"""
SELECT split, Index, {sql_clean('RoadType')} AS RoadType_raw, {sql_clean('Weather')} AS Weather_raw
FROM ({SQL_ROWS}) r
"""


def encode_categories(cleaned: DataFrame) -> DataFrame:
    """Add RoadType_le / Weather_le to rows holding RoadType_raw / Weather_raw.

    Vocabularies are fitted over all given rows (train and test together).
    """
    out = cleaned
    for src, code in (("RoadType_raw", "RoadType_le"), ("Weather_raw", "Weather_le")):
        vocab = rank_distinct(cleaned.select(src), src, code)
        out = out.join(vocab, src, "left")
    return out


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """RoadType_le and Weather_le: rank among sorted cleaned values of both splits."""
    enc = encode_categories(category_clean(spark, data_dir))
    return enc.select("split", "Index", "RoadType_le", "Weather_le")


LABEL_ENCODE_SQL = f"""
WITH c AS (
  SELECT split, Index, {sql_clean('RoadType')} AS r, {sql_clean('Weather')} AS w FROM ({SQL_ROWS}) x),
rv AS (SELECT r, CAST(row_number() OVER (ORDER BY r COLLATE "C") - 1 AS INT) AS code FROM (SELECT DISTINCT r FROM c)),
wv AS (SELECT w, CAST(row_number() OVER (ORDER BY w COLLATE "C") - 1 AS INT) AS code FROM (SELECT DISTINCT w FROM c))
SELECT c.split, c.Index, rv.code AS RoadType_le, wv.code AS Weather_le
FROM c JOIN rv USING (r) JOIN wv USING (w)
"""


def interaction_codes(encoded: DataFrame) -> DataFrame:
    """Add road_weather_interaction '<road>_<weather>' and its text-sorted code."""
    inter = encoded.withColumn(
        "road_weather_interaction",
        F.concat(F.col("RoadType_le").cast("string"), F.lit("_"), F.col("Weather_le").cast("string")),
    )
    vocab = rank_distinct(inter.select("road_weather_interaction"), "road_weather_interaction", "road_weather_le")
    return inter.join(vocab, "road_weather_interaction", "left")


def interaction_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of the (road code, weather code) pair, ranked as text over both splits."""
    out = interaction_codes(encode_categories(category_clean(spark, data_dir)))
    return out.select("split", "Index", "road_weather_interaction", "road_weather_le")


INTERACTION_ENCODE_SQL = f"""
WITH le AS ({LABEL_ENCODE_SQL}),
i AS (SELECT split, Index, CAST(RoadType_le AS VARCHAR) || '_' || CAST(Weather_le AS VARCHAR) AS t FROM le),
v AS (SELECT t, CAST(row_number() OVER (ORDER BY t COLLATE "C") - 1 AS INT) AS code FROM (SELECT DISTINCT t FROM i))
SELECT split, Index, t AS road_weather_interaction, code AS road_weather_le FROM i JOIN v USING (t)
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per cleaned RoadType and Weather value (both splits)."""
    cleaned = category_clean(spark, data_dir)
    road = fit_one_hot_vocabulary(cleaned, "RoadType_raw")
    weather = fit_one_hot_vocabulary(cleaned, "Weather_raw")
    return cleaned.select(
        "split", "Index",
        *one_hot_columns("RoadType_raw", road),
        *one_hot_columns("Weather_raw", weather),
    )


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature text as double; unparsable text becomes null."""
    rows = observation_rows(spark, data_dir)
    return rows.select("split", "Index", to_number(F.col("Temperature")).alias("Temperature"))


def _impute(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    temps = numeric_coerce(spark, data_dir)
    train_vals = temps.where(F.col("split") == "train")
    m = approx_median(train_vals, "Temperature") if approximate else exact_median(train_vals, "Temperature")
    return fill_with_scalar(temps, "Temperature", m, "median").select(
        "split", "Index", "Temperature", "filled"
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperatures filled with the exact interpolated train median."""
    return _impute(spark, data_dir, approximate=False)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperatures filled with an approximate train median."""
    return _impute(spark, data_dir, approximate=True)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row/column counts, nulls, distinct values and top-5 text values per column.

    Columns are unpivoted to (place, value) and counted in one aggregation;
    a number stands for table and column there, as tasks hold a key for each
    distinct value.  The top-5 filter is a ranked window that Spark limits per
    partition before the shuffle.
    """
    parts, places = [], []
    for table, df in (("demand_train", read_train(spark, data_dir)), ("demand_test", read_test(spark, data_dir))):
        values = []
        for c, kind in df.dtypes:
            values.append(F.struct(F.lit(len(places)).alias("place"), F.col(c).cast("string").alias("value")))
            places.append(F.struct(
                F.lit(table).alias("table"), F.lit(c).alias("column"), F.lit(len(df.columns)).alias("columns"), F.lit(kind == "string").alias("is_text"),
            ))
        parts.append(df.select(F.inline(F.array(*values))))
    counts = parts[0].unionByName(parts[1]).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.array(*places)[F.col("place")].alias("of"), "value", "n").select("of.*", "value", "n")
    summary = counts.groupBy("table", "column", "columns").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct"),
    )
    w = Window.partitionBy("table", "column").orderBy(F.col("n").desc(), F.col("value"))
    top = (
        counts.where(F.col("is_text") & F.col("value").isNotNull())
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= 5)
        .groupBy("table", "column")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "value"))).alias("t"))
        .select("table", "column", F.transform("t", lambda s: s["value"]).alias("top_values"))
    )
    return summary.join(top, ["table", "column"], "left").select(
        "table", "column", F.col("rows").cast("long"), F.col("columns").cast("int"),
        F.col("nulls").cast("long"), F.col("distinct").cast("long"), "top_values",
    )


def category_vocab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned RoadType/Weather values seen in test but never in train."""
    cleaned = category_clean(spark, data_dir)
    long = cleaned.select(
        "split",
        F.explode(F.array(
            F.struct(F.lit("RoadType").alias("column"), F.col("RoadType_raw").alias("value")),
            F.struct(F.lit("Weather").alias("column"), F.col("Weather_raw").alias("value")),
        )).alias("kv"),
    ).select("split", "kv.*")
    train_vals = long.where(F.col("split") == "train").select("column", "value").distinct()
    test_counts = long.where(F.col("split") == "test").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("test_rows")
    )
    return test_counts.join(train_vals, ["column", "value"], "left_anti")


CATEGORY_VOCAB_DRIFT_SQL = f"""
WITH c AS (SELECT split, {sql_clean('RoadType')} AS r, {sql_clean('Weather')} AS w FROM ({SQL_ROWS}) x),
l AS (SELECT split, 'RoadType' AS "column", r AS value FROM c UNION ALL SELECT split, 'Weather', w FROM c)
SELECT "column", value, count(*) AS test_rows FROM l t
WHERE split = 'test' AND NOT EXISTS (
  SELECT 1 FROM l s WHERE s.split = 'train' AND s."column" = t."column" AND s.value = t.value)
GROUP BY ALL
"""


def stack_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows in one table, tagged by _split, test demand null."""
    return stack_splits(read_train(spark, data_dir), read_test(spark, data_dir), "_split")


STACK_SPLITS_SQL = """
SELECT Index, geohash, day, timestamp, demand, RoadType, Weather, lanes, LargeVehicles, Landmarks,
       Temperature, 'train' AS _split FROM demand_train
UNION ALL
SELECT Index, geohash, day, timestamp, NULL, RoadType, Weather, lanes, LargeVehicles, Landmarks,
       Temperature, 'test' FROM demand_test
"""


def unstack_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack, then split back; both parts are returned tagged in one table."""
    stacked = stack_splits_job(spark, data_dir)
    train, test = unstack_splits(stacked, "_split")
    cols = stacked.columns
    return train.withColumn("_split", F.lit("train")).unionByName(
        test.withColumn("demand", F.lit(None).cast("double")).withColumn("_split", F.lit("test"))
    ).select(cols)


def raw_observation_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits with a fixed schema, exact NA tokens turned into nulls."""
    return read_raw_observations(spark, data_dir)


def _sql_number(x: str) -> str:
    from cellcast.functions.text import ASCII_SPACE, INFINITIES, NUMBER_PATTERN

    t = f"regexp_replace({x}, '^{ASCII_SPACE}+|{ASCII_SPACE}+$', '', 'g')"
    infinities = ", ".join(f"'{text}'" for text in INFINITIES)
    return f"CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') OR {t} IN ({infinities}) THEN TRY_CAST({t} AS DOUBLE) END"


NUMERIC_COERCE_SQL = f"SELECT split, Index, {_sql_number('Temperature')} AS Temperature FROM ({SQL_ROWS}) r"

MEDIAN_IMPUTE_SQL = f"""
WITH n AS ({NUMERIC_COERCE_SQL}), m AS (SELECT median(Temperature) AS m FROM n WHERE split = 'train')
SELECT split, Index, coalesce(Temperature, m) AS Temperature, Temperature IS NULL AND m IS NOT NULL AS filled FROM n, m
"""


def _sql_profile(table: str, cols: list[tuple[str, bool]]) -> str:
    casts = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c, _ in cols)
    text = ", ".join(f"'{c}'" for c, is_text in cols if is_text)
    return f"""
SELECT '{table}' AS tbl, name AS col, value, {len(cols)} AS ncols, name IN ({text}) AS is_text FROM (
  UNPIVOT (SELECT {casts} FROM {table}) ON COLUMNS(*) INTO NAME name VALUE value) u
"""


def _column_profile_sql() -> str:
    from cellcast.sources.observations import TEST_SCHEMA, TRAIN_SCHEMA

    def cols(schema):
        return [(f.name, f.dataType.simpleString() == "string") for f in schema.fields]

    def unpivot(table, schema):
        # UNPIVOT drops nulls, so nulls are counted from the table itself.
        return _sql_profile(table, cols(schema))

    def nulls(table, schema):
        parts = [f"SELECT '{table}' AS tbl, '{c}' AS col, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM {table}" for c, _ in cols(schema)]
        return " UNION ALL ".join(parts)

    return f"""
WITH l AS ({unpivot('demand_train', TRAIN_SCHEMA)} UNION ALL {unpivot('demand_test', TEST_SCHEMA)}),
nn AS ({nulls('demand_train', TRAIN_SCHEMA)} UNION ALL {nulls('demand_test', TEST_SCHEMA)}),
nc AS (SELECT 'demand_train' AS tbl, {len(TRAIN_SCHEMA.fields)} AS ncols UNION ALL SELECT 'demand_test', {len(TEST_SCHEMA.fields)}),
c AS (SELECT tbl, col, is_text, value, count(*) AS n FROM l GROUP BY ALL),
d AS (SELECT tbl, col, count(*) AS distinct_values FROM c GROUP BY ALL),
t AS (SELECT tbl, col, list(value ORDER BY n DESC, value COLLATE "C") AS top FROM (
        SELECT *, row_number() OVER (PARTITION BY tbl, col ORDER BY n DESC, value COLLATE "C") AS rn FROM c WHERE is_text)
      WHERE rn <= 5 GROUP BY ALL)
SELECT nn.tbl AS "table", nn.col AS "column", nn.rows, CAST(nc.ncols AS INT) AS columns, nn.nulls,
  coalesce(d.distinct_values, 0) AS "distinct", t.top AS top_values
FROM nn JOIN nc USING (tbl) LEFT JOIN d USING (tbl, col) LEFT JOIN t USING (tbl, col)
"""


COLUMN_PROFILE_SQL = _column_profile_sql()

UNSTACK_SPLITS_SQL = STACK_SPLITS_SQL


def _raw_read_sql() -> str:
    from cellcast.functions.text import NA_TOKENS
    from cellcast.sources.observations import OBSERVATION_FIELDS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    cols = []
    for f in OBSERVATION_FIELDS:
        if f.dataType.simpleString() == "string":
            cols.append(f"CASE WHEN {f.name} IN ({tokens}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)}, split FROM ({SQL_ROWS}) r"


RAW_OBSERVATION_READ_SQL = _raw_read_sql()
