"""Predict each lot's base price from its airports, name and amenities."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from lotwatch.operators.frames import union_by_name
from lotwatch.operators.listings import as_lots
from lotwatch.operators.prices import get_base_prices
from lotwatch.operators.skew import skew_join
from lotwatch.plans.catalog.attributes import AMENITY_KEYS, parse_listing_attributes
from lotwatch.session import run_concurrently, materialize
from lotwatch.settings import DEFAULTS, Settings
from lotwatch.sources.tables import Source, Tables

# Number of feature hashing buckets per column. Terms that collide share a coefficient.
_HASHED_FEATURES = {"airports": 509, "traits": 251}
# Prior weight, in lots, that shrinks each term's residual correction toward zero.
_PRIOR_TERM_LOTS = 0.5
# Ridge penalty, in lots: roughly how many it takes for the data to outweigh the regularization.
_PRIOR_LOTS = 0.2
# Fallback prediction when the training folds contain no priced lots.
_DEFAULT_LOG_PRICE = 0.0
_LOWEST_PRICE, _HIGHEST_PRICE = 0.01, 1e10
_SHUTTLE_STEP_MINUTES = 5


def base_price_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, folds: int = 5
) -> DataFrame:
    """Return each lot's actual base price and the price predicted from comparable lots.

    A ridge regression fits the log price on hashed airport and trait terms. Every term, however
    rare, then gets a correction from the residuals of its lots. Lots are hashed by ID into
    ``folds`` and predictions are made out of fold, so an outlier price cannot leak into its own
    prediction.
    """
    lots = materialize(_build_lot_attributes(Tables(spark, source), settings))
    fold = pmod(xxhash64("lot_id"), lit(folds))
    examples = _encode_features(lots).withColumns(
        {"fold": fold, "label": ln("base_price")}
    )
    labels_per_fold = dict(examples.groupBy("fold").agg(count("label")).collect())

    def fit_and_predict(held_out_fold: int) -> DataFrame:
        scoring_df = examples.withColumn("held_out", lit(held_out_fold))
        n_train = sum(labels_per_fold.values()) - labels_per_fold.get(held_out_fold, 0)
        if not n_train:
            return scoring_df.withColumn("prediction", lit(_DEFAULT_LOG_PRICE))
        train_df = examples.filter(
            (col("fold") != held_out_fold) & col("label").isNotNull()
        )
        ridge = LinearRegression(regParam=_PRIOR_LOTS / n_train, standardization=False)
        return ridge.fit(train_df).transform(scoring_df)

    columns = [*lots.columns, "fold", "held_out", "label", "prediction"]
    predictions = materialize(
        union_by_name(run_concurrently(spark, fit_and_predict, range(folds))).select(
            columns
        )
    )
    price = least(greatest(exp("corrected"), lit(_LOWEST_PRICE)), lit(_HIGHEST_PRICE))
    return _apply_residual_correction(predictions).select(
        "lot_id", "base_price", F.round(price, 2).alias("predicted_price")
    )


def _apply_residual_correction(predictions: DataFrame) -> DataFrame:
    """Adjust each out-of-fold prediction by its terms' mean residuals in the training folds."""

    def weight_terms(column: str, weight: Column) -> Column:
        return transform(
            column, lambda term: struct(_categorical_term(column, term), weight)
        )

    airport_weight = lit(1.0) / F.size("airports")
    weighted_terms = concat(
        weight_terms("airports", airport_weight), weight_terms("traits", lit(1.0))
    )
    terms = predictions.select("*", inline(weighted_terms).alias("term", "weight"))
    is_held_out = col("fold") == col("held_out")
    weight = col("weight")

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(20,9)")).cast("double")

    residual_sum = exact_sum(weight * (col("label") - col("prediction")))
    effects = (
        terms.filter(~is_held_out & col("label").isNotNull())
        .groupBy("term", "held_out")
        .agg((residual_sum / (exact_sum(weight) + _PRIOR_TERM_LOTS)).alias("effect"))
    )
    # Co-occurring terms capture the same residual, so clamp the total to avoid double counting.
    effect = zeroifnull("effect")
    lower = least(F.min(effect), lit(0))
    upper = greatest(F.max(effect), lit(0))
    correction = greatest(lower, least(upper, exact_sum(weight * effect)))
    return (
        skew_join(terms.filter(is_held_out), effects, ["term", "held_out"], "left")
        .groupBy("lot_id", "base_price", "prediction")
        .agg((col("prediction") + correction).alias("corrected"))
    )


def _build_lot_attributes(tables: Tables, settings: Settings) -> DataFrame:
    """Return each lot's base price, ``airports`` and ``traits`` (name tokens and amenities)."""
    airports = tables.near_me.groupBy(col("listing_id").alias("location_id")).agg(
        collect_set("near_id").cast("array<string>").alias("airports")
    )
    attributes = parse_listing_attributes(tables.listing_attrs, settings)
    name_tokens = array_distinct(
        regexp_extract_all(F.lower("lot_name"), lit(r"\p{L}+"), 0)
    )
    amenities = {name: col(name) for name in AMENITY_KEYS}
    amenities["shuttle"] = floor(col("shuttle_minutes") / _SHUTTLE_STEP_MINUTES)
    amenity_terms = array(
        *(_categorical_term(name, value) for name, value in amenities.items())
    )
    lots = as_lots(tables.listings).filter(col("location_id").isNotNull())
    return (
        skew_join(lots, airports, "location_id", "left")
        .join(attributes.withColumnRenamed("listing_id", "lot_id"), "lot_id", "left")
        .join(get_base_prices(tables.listing_prices), "lot_id", "left")
        .select(
            "lot_id",
            "base_price",
            coalesce("airports", array()).alias("airports"),
            concat(coalesce(name_tokens, array()), amenity_terms).alias("traits"),
        )
    )


def _categorical_term(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("unknown")))


def _encode_features(lots: DataFrame) -> DataFrame:
    """Add a ``features`` vector of hashed traits and L1-normalized hashed airports."""
    stages = [
        *(
            HashingTF(numFeatures=size, inputCol=column, outputCol=f"has_{column}")
            for column, size in _HASHED_FEATURES.items()
        ),
        Normalizer(p=1.0, inputCol="has_airports", outputCol="airport_shares"),
        VectorAssembler(
            inputCols=["airport_shares", "has_traits"], outputCol="features"
        ),
    ]
    return PipelineModel(stages).transform(lots)
