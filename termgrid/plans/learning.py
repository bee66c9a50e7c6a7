"""ML models trained on the stored timetable.

Shifts whose id is a multiple of five are held out as the test set and never used for training.
The models are convex or use no randomness, so results are reproducible.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions.clock import HOUR
from termgrid.functions.text import split_member_groups
from termgrid.operators.clustering import fit_centres, nearest_centre
from termgrid.operators.intervals import to_valid_intervals
from termgrid.operators.partitioning import join_lookup
from termgrid.operators.rules import with_overcrowded
from termgrid.plans import views
from termgrid.runtime import materialize
from termgrid.sources.warehouse import Warehouse

# Teaching type codes that precede the two-digit suffix of a shift name: lecture, lecture with
# practice, laboratory and tutorial.
TEACHING_TYPES = ("T", "TP", "PL", "OT")

_PERIODS = ("morning", "afternoon", "evening", "weekend")


def estimate_missing_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the enrollment of every shift, primarily to impute missing values.

    Regresses log enrollment on the leave-one-out mean for the shift's teaching type and student
    group count, the mean residual of the subject's other shifts, and the room capacity and
    duration of its classes.
    """
    tables = Warehouse(spark, data_dir)
    class_stats = (
        to_valid_intervals(tables.read("schedules"))
        .join(tables.read("class_rooms"), "room_id", "left")
        .groupBy("shift_id")
        .agg(F.expr("avg(ln(capacity)) AS room_size"), _mean_hours())
    )
    subset = F.when(F.col("enrollment") <= 0, "unknown").otherwise(_train_test_split())
    shifts = (
        _shifts_with_attributes(tables)
        .withColumn("subset", subset)
        .withColumn("size", F.expr("if(subset = 'train', ln(enrollment), NULL)"))
    )
    global_mean = shifts.agg(F.avg("size")).first()[0]
    output_cols = ["shift_id", "subset", "enrollment"]
    if global_mean is None:
        return shifts.select(
            *output_cols, F.lit(None).cast("double").alias("estimated_enrollment")
        )

    shifts = _with_leave_one_out_mean(
        shifts, ["kind", "groups"], F.col("size") - global_mean, "of_kind"
    )
    residual = F.col("size") - global_mean - F.col("of_kind")
    shifts = _with_leave_one_out_mean(shifts, ["subject_id"], residual, "of_subject")
    features = _feature_vector(
        "of_kind",
        "of_subject",
        *_with_null_indicator("room_size"),
        *_with_null_indicator("hours"),
    )
    shifts = materialize(
        shifts.join(class_stats, "shift_id", "left").select(
            *output_cols, "size", features
        )
    )

    estimator = GeneralizedLinearRegression(labelCol="size", regParam=1e-3)
    predictions = estimator.fit(shifts.filter("subset = 'train'")).transform(shifts)
    return predictions.selectExpr(
        *output_cols, f"least(exp(prediction), {2**31}) AS estimated_enrollment"
    )


def predict_overcrowding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shift's overcrowding probability so high-risk shifts can be placed first.

    The logistic regression uses only features available before room assignment.
    """
    tables = Warehouse(spark, data_dir)
    labels = (
        views.processed_classes(tables)
        .transform(with_overcrowded, tables.read("shifts"), tables.read("class_rooms"))
        .filter("capacity IS NOT NULL")
        .groupBy("shift_id")
        .agg(F.bool_or("overcrowded").alias("overcrowded"))
    )
    time_features = (
        views.timed_classes(tables)
        .groupBy("shift_id")
        .agg(
            _mean_hours(), F.avg((_period() == "evening").cast("int")).alias("evenings")
        )
    )
    log_enrollment = "ln(1D + greatest(enrollment, 0))"
    type_terms = [
        f"if(kind = '{kind}', {term}, 0)"
        for kind in TEACHING_TYPES
        for term in (1, log_enrollment)
    ]
    features = _feature_vector(
        log_enrollment, *type_terms, "ln(1 + groups)", "hours", "evenings"
    )
    shifts = materialize(
        _shifts_with_attributes(tables)
        .join(labels, "shift_id")
        .join(time_features, "shift_id", "left")
        .select(
            "shift_id", _train_test_split().alias("subset"), "overcrowded", features
        )
    )

    train = shifts.filter("subset = 'train'").withColumn(
        "label", F.expr("double(overcrowded)")
    )
    positives, total = train.agg(F.count_if("overcrowded"), F.count("*")).first()
    if positives in (0, total):
        scored = shifts.withColumn("risk", F.lit((positives + 1) / (total + 2)))
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, predictionCol="risk"
        )
        scored = estimator.fit(train).transform(shifts)
    return scored.drop("features")


def cluster_room_usage(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster rooms by their share of morning, afternoon, evening and weekend classes.

    Runs k-means on all distinct usage profiles, weighted by the number of rooms per profile.
    """
    share_cols = [f"{period}_share" for period in _PERIODS]
    rooms = materialize(
        views.timed_classes(Warehouse(spark, data_dir))
        .filter("room_id IS NOT NULL")
        .withColumn("period", _period())
        .groupBy("room_id")
        .agg(
            F.count("*").alias("classes"),
            *(
                F.expr(f"count_if(period = '{p}') / count(*) AS {p}_share")
                for p in _PERIODS
            ),
        )
    )
    profiles = materialize(rooms.groupBy(*share_cols).agg(F.count("*").alias("rooms")))
    centres = fit_centres(profiles, share_cols, "rooms", clusters)
    return rooms.withColumn("cluster_no", nearest_centre(share_cols, centres))


def _shifts_with_attributes(tables: Warehouse) -> DataFrame:
    """Return shifts with their teaching type (``kind``) and student group count (``groups``)."""
    group_counts = tables.read("class_groups").select(
        "class_group_id", F.size(split_member_groups("name")).alias("groups")
    )
    teaching_type = F.regexp_extract(
        "name", rf"({'|'.join(TEACHING_TYPES)})[0-9]{{2}}\z", 1
    )
    return (
        tables.read("shifts")
        .join(group_counts, "class_group_id", "left")
        .withColumn("kind", teaching_type)
        .fillna({"kind": "", "groups": 0})
    )


def _with_leave_one_out_mean(
    shifts: DataFrame, group_cols: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the leave-one-out group mean of ``value``, shrunk towards 0 for small groups."""
    totals = shifts.groupBy(*group_cols).agg(
        F.sum(value).alias("total"), F.count(value).alias("known")
    )
    loo_sum = F.coalesce("total", F.lit(0)) - F.coalesce(value, F.lit(0))
    loo_count = F.col("known") - value.isNotNull().cast("int")
    return join_lookup(shifts, totals, group_cols).select(
        *shifts.columns, (loo_sum / (loo_count + 0.5)).alias(output_col)
    )


def _train_test_split() -> Column:
    return F.when(F.col("shift_id") % 5 == 0, "test").otherwise("train")


def _period() -> Column:
    return (
        F.when(F.weekday("class_date") >= 5, "weekend")
        .when(F.col("starts") < 12 * HOUR, "morning")
        .when(F.col("starts") < 18 * HOUR, "afternoon")
        .otherwise("evening")
    )


def _mean_hours() -> Column:
    return F.expr(f"avg(ends - starts) / {HOUR} AS hours")


def _with_null_indicator(column: str) -> tuple[str, str]:
    return column, f"{column} IS NULL"


def _feature_vector(*exprs: str) -> Column:
    """Assemble SQL expressions into a ``features`` vector, replacing nulls with 0."""
    elements_sql = ", ".join(f"coalesce(double({expr}), 0)" for expr in exprs)
    return array_to_vector(F.expr(f"array({elements_sql})")).alias("features")
