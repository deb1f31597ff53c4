"""Predict the probability that a slot will sell out from an earlier availability reading."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, floor, least, lit, struct, when

from lotwatch.functions.clock import DAY, timestamp_ntz_literal, to_gmt
from lotwatch.functions.occupancy import percent, meets_utilization_threshold
from lotwatch.operators.availability import SLOT_KEYS, filter_valid_readings
from lotwatch.operators.frames import create_single_row_df, union_by_name
from lotwatch.session import materialize, new_shared_path
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sinks.versions import StoredFolder
from lotwatch.sources.tables import Source, Tables

WARNING_DAYS = 7


class FeatureCaps(NamedTuple):
    """Upper limits at which features are clipped. They bound the aggregated training set's size."""

    percent: int = 120
    days_ahead: int = 60


def sellout_risk_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    test_days: int = 14,
    saturation: FeatureCaps = FeatureCaps(),
) -> DataFrame:
    """Train and save the model, then score a holdout set of the ``test_days`` days before today."""
    model_store = StoredFolder(spark, output or new_shared_path(spark, "sellout_risk"))
    slots = summarize_early_readings(
        Tables(spark, source).availability_updates, settings
    )
    first_test_day = settings.today - test_days * DAY
    _train_and_save(
        slots.filter(col("avail_date") < first_test_day), model_store, saturation
    )
    test_df = slots.filter(
        col("avail_date").between(first_test_day, settings.today - DAY)
    )
    return with_risk(test_df, model_store).select(*SLOT_KEYS, "sold_out", "risk")


def sellout_risk_warnings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    min_risk: float = 0.5,
    saturation: FeatureCaps = FeatureCaps(),
) -> DataFrame:
    """Return upcoming slots that are not yet sold out but have a risk of at least ``min_risk``.

    Each slot is scored on its latest reading as of ``settings.now``, using the model saved at
    ``output``. If no model exists, one is trained on daily snapshots of past slots.
    """
    model_store = StoredFolder(spark, output or new_shared_path(spark, "sellout_risk"))
    now = to_gmt(timestamp_ntz_literal(settings.now), settings.zone)
    readings = filter_valid_readings(Tables(spark, source).availability_updates)
    readings = readings.filter(col("changed_at") <= now).withColumn(
        "state", _reading_state(settings)
    )
    is_upcoming = col("avail_date") >= settings.today
    latest = F.max("state").alias("state")
    if not model_store.version:
        snapshots = (
            readings.filter(~is_upcoming)
            .groupBy(*SLOT_KEYS, "state.days_ahead")
            .agg(latest)
        )
        label = (
            F.max("state")
            .over(Window.partitionBy(*SLOT_KEYS))["sold_out"]
            .alias("sold_out")
        )
        _train_and_save(
            snapshots.select("state.percent", "state.days_ahead", label),
            model_store,
            saturation,
        )
    slots = (
        readings.filter(is_upcoming)
        .groupBy(*SLOT_KEYS)
        .agg(latest)
        .filter(~col("state.sold_out"))
    )
    scored = with_risk(
        slots.select(*SLOT_KEYS, "state.days_ahead", "state.percent"), model_store
    )
    return scored.filter(col("risk") >= min_risk)


def summarize_early_readings(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return features and a label for each slot with a reading at least ``WARNING_DAYS`` ahead.

    ``percent`` booked and ``days_ahead`` come from the latest such reading, and ``sold_out`` from
    the latest reading overall.
    """
    state = _reading_state(settings)
    return (
        filter_valid_readings(readings)
        .groupBy(*SLOT_KEYS)
        .agg(
            F.max(when(state["days_ahead"] >= WARNING_DAYS, state)).alias("early"),
            F.max(state).alias("outcome"),
        )
        .filter(col("early").isNotNull())
        .select(*SLOT_KEYS, "early.percent", "early.days_ahead", "outcome.sold_out")
    )


def with_risk(slots: DataFrame, model_store: StoredFolder) -> DataFrame:
    """Add the ``risk`` predicted by the saved model from ``percent`` and ``days_ahead``."""
    saturation = FeatureCaps(*model_store.notes.get("saturation", ()))
    inputs = _cap_features(slots.withColumn("slot", struct("*")), saturation)
    scored = LogisticRegressionModel.load(model_store.current).transform(
        _with_features(inputs)
    )
    return scored.select("slot.*", vector_to_array("probability")[1].alias("risk"))


def _reading_state(settings: Settings) -> Column:
    """Build a struct of a slot's state at a reading, ordered so that ``max`` picks the latest."""
    return struct(
        "changed_at",
        "update_id",
        floor(percent(col("booked"), col("capacity"))).alias("percent"),
        datediff("avail_date", col("changed_at").cast("date")).alias("days_ahead"),
        meets_utilization_threshold(settings.threshold).alias("sold_out"),
    )


def _cap_features(slots: DataFrame, saturation: FeatureCaps) -> DataFrame:
    limits = saturation._asdict().items()
    return slots.withColumns({name: least(name, lit(limit)) for name, limit in limits})


def _train_and_save(
    slots: DataFrame, model_store: StoredFolder, saturation: FeatureCaps
) -> None:
    with model_store.replacing({"saturation": saturation}) as model_path:
        _fit_logistic_regression(_cap_features(slots, saturation)).save(model_path)


def _fit_logistic_regression(slots: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on slots grouped by features and label, weighted by count.

    Both features are small integers, so one aggregation reduces any number of slots to at most
    about 13,000 rows. The solver iterates over them in a fixed order, so training is deterministic.
    """
    group_keys = ["percent", "days_ahead", "sold_out"]
    # Add one half-weight pseudo-observation per class so the fit is defined on single-class data.
    prior_rows = [
        create_single_row_df(
            slots.sparkSession,
            percent=lit(100 * sold_out),
            days_ahead=lit(WARNING_DAYS),
            sold_out=lit(sold_out),
            count=lit(0.5),
        )
        for sold_out in (False, True)
    ]
    counts = union_by_name([slots.groupBy(*group_keys).count(), *prior_rows])
    sorted_counts = materialize(
        counts.repartition(1).sortWithinPartitions(*group_keys, "count")
    )
    train_df = _with_features(sorted_counts).withColumn(
        "label", col("sold_out").cast("double")
    )
    return LogisticRegression(weightCol="count", regParam=1e-4, maxIter=30).fit(
        train_df
    )


def _with_features(slots: DataFrame) -> DataFrame:
    fill_rate = col("percent") / 100
    weeks = col("days_ahead") / 7
    return slots.withColumn(
        "features",
        array_to_vector(array(fill_rate, fill_rate**2, weeks, fill_rate * weeks)),
    )
