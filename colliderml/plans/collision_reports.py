"""Reports over the collisions table: profiling, current events, splits, samples and moments.

Each function takes (spark, data_dir) and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colliderml.functions import FEATURES, LABEL, NUMERIC_COLUMNS
from colliderml.operators import events, profile, sampling, scaling
from colliderml.operators.correlations import pair_correlations
from colliderml.plans.sql_text import CURRENT_ROWS, VALID_CURRENT, keyed_uniform_sql
from colliderml.sources import read_table, work_dir

QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collisions")


def describe_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored column of collisions with its position, SQL type and nullability."""
    return profile.describe_schema(_collisions(spark, data_dir))


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row counts of the collisions, csv_lines and model_scores tables."""
    names = ("collisions", "csv_lines", "model_scores")
    return profile.row_counts({n: read_table(spark, data_dir, n) for n in names})


INPUT_ROW_COUNTS_SQL = """
SELECT 'collisions' AS table_name, count(*)::BIGINT AS rows FROM collisions
UNION ALL SELECT 'csv_lines', count(*)::BIGINT FROM csv_lines
UNION ALL SELECT 'model_scores', count(*)::BIGINT FROM model_scores
"""


def collision_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of collisions per label value, null as its own group."""
    return profile.label_distribution(_collisions(spark, data_dir).select(LABEL))


COLLISION_LABEL_DISTRIBUTION_SQL = "SELECT label, count(*)::BIGINT AS rows FROM collisions GROUP BY label"


def collision_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: nulls per column of collisions."""
    return profile.null_counts(_collisions(spark, data_dir))


def collision_non_finite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN, +inf, -inf and float32-overflow counts for the label and each feature."""
    return profile.non_finite_counts(_collisions(spark, data_dir), NUMERIC_COLUMNS)


COLLISION_NON_FINITE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE isnan({c}))::BIGINT AS nan_count, "
    f"count(*) FILTER (WHERE {c} = 'Infinity'::DOUBLE)::BIGINT AS pos_inf_count, "
    f"count(*) FILTER (WHERE {c} = '-Infinity'::DOUBLE)::BIGINT AS neg_inf_count, "
    f"count(*) FILTER (WHERE NOT isnan({c}) AND NOT isinf({c}) AND abs({c}) > 3.4028234663852886e38)::BIGINT "
    f"AS overflow_count FROM collisions"
    for c in NUMERIC_COLUMNS
)


def collision_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of label and features: null, NaN, infinite, finite counts and finite range/mean."""
    return profile.data_quality_report(_collisions(spark, data_dir), NUMERIC_COLUMNS)


COLLISION_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE isnan({c}))::BIGINT AS nan_count, "
    f"count(*) FILTER (WHERE isinf({c}))::BIGINT AS inf_count, "
    f"count(*) FILTER (WHERE isfinite({c}))::BIGINT AS finite_count, "
    f"min({c}) FILTER (WHERE isfinite({c})) AS min_finite, "
    f"max({c}) FILTER (WHERE isfinite({c})) AS max_finite, "
    f"avg({c}) FILTER (WHERE isfinite({c})) AS mean_finite FROM collisions"
    for c in NUMERIC_COLUMNS
)


def collision_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct events and events delivered in more than one version."""
    return profile.duplicate_rows_summary(_collisions(spark, data_dir).select("event_id", "ingested_at"))


COLLISION_DUPLICATES_SQL = """
SELECT (SELECT count(*) FROM collisions)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM collisions))::BIGINT AS distinct_rows,
       (SELECT count(DISTINCT event_id) FROM collisions)::BIGINT AS distinct_events,
       (SELECT count(*) FROM (SELECT event_id FROM collisions GROUP BY event_id
                              HAVING count(DISTINCT ingested_at) > 1))::BIGINT AS corrected_events
"""


def run_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data-taking run: current events by class and the recorded time range."""
    cols = ["event_id", "ingested_at", "run_id", LABEL, "recorded_at"]
    cur = events.current_rows(_collisions(spark, data_dir).select(*cols))
    return profile.run_label_balance(cur)


RUN_BALANCE_SQL = f"""
SELECT run_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE label = 1)::BIGINT AS signal_events,
       count(*) FILTER (WHERE label = 0)::BIGINT AS background_events,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1))::BIGINT AS other_events,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM ({CURRENT_ROWS}) GROUP BY run_id
"""


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events that feature preparation must quarantine, one row per failed check."""
    return events.invalid_event_report(_collisions(spark, data_dir))


def _feature_count_sql(cond: str) -> str:
    return " + ".join(f"(CASE WHEN {cond.format(x=f)} THEN 1 ELSE 0 END)" for f in FEATURES)


QUARANTINED_EVENTS_SQL = f"""
WITH cur AS ({CURRENT_ROWS}),
checks AS (
  SELECT event_id, run_id, ingested_at, 'label_null' AS reason, 0 AS bad_features FROM cur WHERE label IS NULL
  UNION ALL SELECT event_id, run_id, ingested_at, 'label_out_of_domain', 0 FROM cur
    WHERE label IS NOT NULL AND label NOT IN (0, 1)
  UNION ALL SELECT event_id, run_id, ingested_at, 'feature_null', {_feature_count_sql("{x} IS NULL")} FROM cur
  UNION ALL SELECT event_id, run_id, ingested_at, 'feature_nan', {_feature_count_sql("isnan({x})")} FROM cur
  UNION ALL SELECT event_id, run_id, ingested_at, 'feature_infinite', {_feature_count_sql("isinf({x})")} FROM cur
  UNION ALL SELECT event_id, run_id, ingested_at, 'feature_overflow',
    {_feature_count_sql("isfinite({x}) AND abs({x}) > 3.4028234663852886e38")} FROM cur
)
SELECT event_id, run_id, ingested_at, reason, CAST(bad_features AS INTEGER) AS bad_features FROM checks
WHERE reason IN ('label_null', 'label_out_of_domain') OR bad_features > 0
"""


def cleaned_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current event's int label and single-precision, cleaned, clipped feature array."""
    return events.clean_feature_arrays(_collisions(spark, data_dir))


def _valid_current(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return events.valid_current_events(_collisions(spark, data_dir), extra)


def valid_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and sample standard deviation of each feature over valid current events."""
    return scaling.feature_moments(_valid_current(spark, data_dir))


VALID_FEATURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(*)::BIGINT AS rows, avg({f}) AS mean, stddev_samp({f}) AS stddev "
    f"FROM ({VALID_CURRENT})"
    for f in FEATURES
)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features over valid current events."""
    return pair_correlations(_valid_current(spark, data_dir), FEATURES)


def valid_feature_moments_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and feature: rows, mean and sample standard deviation over valid current events."""
    return scaling.feature_moments(_valid_current(spark, data_dir), by=[LABEL])


VALID_FEATURE_MOMENTS_BY_LABEL_SQL = "\nUNION ALL\n".join(
    f"SELECT label, '{f}' AS feature, count(*)::BIGINT AS rows, avg({f}) AS mean, stddev_samp({f}) AS stddev "
    f"FROM ({VALID_CURRENT}) GROUP BY label"
    for f in FEATURES
)


def valid_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 2000) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% quantiles of each feature over valid current events.

    One aggregation of mergeable quantile sketches (relative rank error
    1 / accuracy), partial per task and merged after the shuffle.
    """
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    long = profile.long_values(_valid_current(spark, data_dir), FEATURES, name="feature")
    per_feature = long.groupBy("feature").agg(F.percentile_approx("x", probs, accuracy).alias("values"))
    return per_feature.select(
        "feature", F.explode(F.arrays_zip(probs.alias("probability"), F.col("values").alias("value"))).alias("q")
    ).select("feature", F.col("q.probability").alias("probability"), F.col("q.value").alias("value"))


def _with_split(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return sampling.keyed_split(_valid_current(spark, data_dir, extra))


def _labels_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.keyed_split(events.valid_current_labels(_collisions(spark, data_dir)))


def keyed_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current events assigned to train or test by u(42, event_id) < 0.8."""
    return _labels_with_split(spark, data_dir).select("event_id", "split")


KEYED_SPLIT_ASSIGNMENT_SQL = f"""
SELECT event_id, CASE WHEN {keyed_uniform_sql('42')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({VALID_CURRENT})
"""


def seeded_split_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Valid current events split 80/20 by Spark's seeded generator.

    Rows are sorted by event_id inside each partition before drawing, so the
    same input and partitioning give the same split on every run.
    """
    valid = events.valid_current_labels(_collisions(spark, data_dir)).select("event_id").sortWithinPartitions("event_id")
    return sampling.seeded_split(valid, (0.8, 0.2), seed).select("event_id", "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current events per keyed split and class."""
    return _labels_with_split(spark, data_dir).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


SPLIT_CLASS_COUNTS_SQL = f"""
SELECT CASE WHEN {keyed_uniform_sql('42')} < 0.8 THEN 'train' ELSE 'test' END AS split, label,
       count(*)::BIGINT AS rows
FROM ({VALID_CURRENT}) GROUP BY ALL
"""


def keyed_tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5% keyed sample of valid current events of both splits, flagging the nested 2% sample."""
    rows = sampling.keyed_sample(_labels_with_split(spark, data_dir), 0.05)
    u = F.col("_u")
    return (
        rows.withColumn("_u", sampling.keyed_uniform(sampling.SAMPLE_SALT, "event_id"))
        .select("event_id", "split", LABEL, (u < 0.02).alias("in_2pct"))
    )


KEYED_TUNING_SAMPLE_SQL = f"""
SELECT event_id, CASE WHEN {keyed_uniform_sql('42')} < 0.8 THEN 'train' ELSE 'test' END AS split, label,
       {keyed_uniform_sql('sample42')} < 0.02 AS in_2pct
FROM ({VALID_CURRENT}) WHERE {keyed_uniform_sql('sample42')} < 0.05
"""


def seeded_train_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A seeded 5% Bernoulli sample, without replacement, of the keyed train split."""
    train = _labels_with_split(spark, data_dir).where(F.col("split") == "train").select("event_id", LABEL)
    return sampling.seeded_sample(train.sortWithinPartitions("event_id"), fraction, seed)


def train_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each valid current train event in fold floor(k * u(fold42, event_id))."""
    train = _labels_with_split(spark, data_dir).where(F.col("split") == "train")
    return sampling.assign_folds(train, k).select("event_id", "fold")


TRAIN_FOLDS_SQL = f"""
SELECT event_id, CAST(floor(3 * {keyed_uniform_sql('fold42')}) AS INTEGER) AS fold
FROM ({VALID_CURRENT}) WHERE {keyed_uniform_sql('42')} < 0.8
"""


def tuning_fold_class_counts(spark: SparkSession, data_dir: str, k: int = 3, fraction: float = 0.05) -> DataFrame:
    """Rows per fold and class inside the 5% train sample used for forest tuning."""
    train = _labels_with_split(spark, data_dir).where(F.col("split") == "train")
    sample = sampling.assign_folds(sampling.keyed_sample(train, fraction), k)
    return sample.groupBy("fold", LABEL).agg(F.count(F.lit(1)).alias("rows"))


TUNING_FOLD_CLASS_COUNTS_SQL = f"""
SELECT CAST(floor(3 * {keyed_uniform_sql('fold42')}) AS INTEGER) AS fold, label, count(*)::BIGINT AS rows
FROM ({VALID_CURRENT}) WHERE {keyed_uniform_sql('42')} < 0.8 AND {keyed_uniform_sql('sample42')} < 0.05
GROUP BY ALL
"""


def population_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current events of both splits standardised with train mean and population deviation."""
    folder = work_dir(spark, "population-standardized")
    _with_split(spark, data_dir).write.parquet(folder)  # read twice: for the moments and for the result
    rows = spark.read.schema("event_id bigint, " + ", ".join(f"{c} double" for c in NUMERIC_COLUMNS) + ", split string").parquet(folder)
    moments = scaling.population_moments(rows.where(F.col("split") == "train"))
    cols = scaling.standardize_population_columns(moments)
    return rows.select("event_id", "split", F.array(*cols).alias("scaled"))


def _population_sql() -> str:
    from colliderml.plans.sql_text import keyed_uniform_sql

    stats = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURES)
    values = ", ".join(f"({f} - m_{f}) / (CASE WHEN s_{f} = 0 THEN 1.0 ELSE s_{f} END)" for f in FEATURES)
    return (
        f"WITH v AS (SELECT *, CASE WHEN {keyed_uniform_sql('42')} < 0.8 THEN 'train' ELSE 'test' END AS split "
        f"FROM ({VALID_CURRENT})), m AS (SELECT {stats} FROM v WHERE split = 'train') "
        f"SELECT event_id, split, [{values}] AS scaled FROM v, m"
    )


# Population-deviation scaling fitted on train; a zero deviation uses a divisor of 1.
POPULATION_STANDARDIZED_SQL = _population_sql()


# Nulls per column of collisions.
COLLISION_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}"
    for c in ["event_id", "run_id", "recorded_at", "ingested_at", *NUMERIC_COLUMNS]
) + " FROM collisions"


def quarantine_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and quarantine reason: events failing that check and their failing features in total.

    Points at detector runs or feeds that produce bad deliveries.
    """
    report = events.invalid_event_report(_collisions(spark, data_dir))
    return report.groupBy("run_id", "reason").agg(
        F.count(F.lit(1)).alias("events"), F.sum("bad_features").cast("bigint").alias("bad_features")
    )


QUARANTINE_BY_RUN_SQL = f"""
SELECT run_id, reason, count(*)::BIGINT AS events, sum(bad_features)::BIGINT AS bad_features
FROM ({QUARANTINED_EVENTS_SQL}) GROUP BY run_id, reason
"""


# Stored columns of collisions with their SQL type names; every stored column is nullable.
DESCRIBE_COLLISIONS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
       true AS nullable
FROM (DESCRIBE collisions)
"""


def feature_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feature: valid current events, their mean, the train mean and the shift in train deviations.

    drift_z = (run mean - train mean) / train sample deviation (null when that
    deviation is 0 or undefined); runs whose inputs drift stand out.

    One aggregation by (run, feature) also keeps each run's train-row count,
    mean and sum of squared deviations; the train-wide mean and deviation are
    combined from those per-run parts (the parallel variance formula) with a
    window over the small aggregated table, so the rows are read once.
    """
    rows = _with_split(spark, data_dir, extra=("run_id",))
    long = profile.long_values(rows, FEATURES, name="feature", keep=("run_id", "split"))
    tx = F.when(F.col("split") == "train", F.col("x"))
    per_run = long.groupBy("run_id", "feature").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean"),
        F.count(tx).alias("_tn"), F.avg(tx).alias("_tmean"), F.var_pop(tx).alias("_tvar"),
    )
    by_feature = Window.partitionBy("feature")
    tn, tmean = F.col("_tn"), F.coalesce(F.col("_tmean"), F.lit(0.0))
    n_all = F.sum(tn).over(by_feature)
    with_mean = per_run.withColumn(
        "train_mean", F.when(n_all > 0, F.sum(tn * tmean).over(by_feature) / n_all)
    )
    m2 = F.sum(
        tn * F.coalesce(F.col("_tvar"), F.lit(0.0)) + tn * F.pow(tmean - F.col("train_mean"), 2)
    ).over(by_feature)
    sd = F.when(n_all > 1, F.sqrt(m2 / (n_all - 1)))
    drift = F.when(sd.isNotNull() & (sd != 0), (F.col("mean") - F.col("train_mean")) / sd)
    return with_mean.select("run_id", "feature", "rows", "mean", "train_mean", drift.alias("drift_z"))


def _drift_sql() -> str:
    from colliderml.plans.sql_text import keyed_uniform_sql

    pairs = " UNION ALL ".join(
        f"SELECT run_id, split, '{f}' AS feature, {f} AS x FROM v" for f in FEATURES
    )
    return f"""
WITH v AS (SELECT *, CASE WHEN {keyed_uniform_sql('42')} < 0.8 THEN 'train' ELSE 'test' END AS split
           FROM ({VALID_CURRENT})),
long AS ({pairs}),
t AS (SELECT feature, avg(x) AS train_mean, stddev_samp(x) AS sd FROM long WHERE split = 'train' GROUP BY feature),
r AS (SELECT run_id, feature, count(*)::BIGINT AS rows, avg(x) AS mean FROM long GROUP BY run_id, feature)
SELECT r.run_id, r.feature, r.rows, r.mean, t.train_mean,
       CASE WHEN t.sd IS NOT NULL AND t.sd <> 0 THEN (r.mean - t.train_mean) / t.sd END AS drift_z
FROM r LEFT JOIN t USING (feature)
"""


# Per-run feature means against the train split's mean, in train deviations.
FEATURE_DRIFT_BY_RUN_SQL = _drift_sql()
