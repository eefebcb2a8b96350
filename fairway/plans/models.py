"""Machine learning jobs on pilotage orders: operator choice, length of stay, order volume, segments and outliers.

Each job builds orders from the archive, unless ``stored_orders`` points to a table written by ``pilotage_orders``.
"""

import logging
import math
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    months_between,
    percentile_approx,
    posexplode,
    unix_seconds,
    upper,
    when,
)

from fairway.functions.values import SECONDS_PER_HOUR
from fairway.plans.archive import build_orders
from fairway.schema import PELINDO_CATEGORY, REPORT_ROWS_SCHEMA, VERIFIER_LISTS_SCHEMA
from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Train/test cutoff: the regressions train on calls arriving before this time and score the later ones.
TRAINING_END = datetime(2024, 7, 1, tzinfo=UTC)
CHOICE_FEATURES = [
    "port_code",
    "kind",
    "route",
    "size_band",
    "log_size",
    "company",
    "company_in_port",
]
STAY_FEATURES = [
    "port_code",
    "kind",
    "route",
    "size_band",
    "log_size",
    "ship",
    "company",
    "berth_in_port",
]
TYPICAL_TONNAGE = 1_500

# Feature hashing dimension. Keep it at several times the number of ships and companies to limit hash collisions.
NUM_FEATURES = 2**17
MAX_ITERATIONS, TOLERANCE = 100, 1e-4

# L2 regularization strength, relative to the loss summed over all training examples.
CHOICE_REGULARIZATION = 4.0
STAY_REGULARIZATION = 10.0
# Operator choice probabilities are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-6

QUARTER, YEAR = 3, 12
# Half-life of the exponential decay applied to past months when estimating a port's market share.
HALF_LIFE_MONTHS = 6
# Pseudocount added to the numerator and denominator of a seasonal factor, shrinking it towards 1 when data is sparse.
SEASON_SMOOTHING = 10

# Lower bound on the peer group spread of each metric, on a log scale.
MIN_SPREADS = {"tonnage": 0.1, "stay": 0.25, "timing": 0.25}
# Ships and ports with fewer non-null values than this fall back to the global quartiles.
MIN_PEERS = 5
# The conventional robust z-score threshold, and the interquartile range (IQR) of the standard normal distribution.
OUTLIER_THRESHOLD = 3.5
NORMAL_IQR = 1.349


def with_features(orders: DataFrame) -> DataFrame:
    """Add derived features for the regression models. All of them are available before the ship arrives."""
    log_size = F.log(col("gt") / TYPICAL_TONNAGE)
    return orders.withColumns(
        {
            "log_size": coalesce(log_size, lit(0.0)),
            "size_band": coalesce(floor(log_size).cast("string"), lit("unknown")),
            "route": upper("route_type"),
            "company_in_port": concat("port_code", "company"),
            "berth_in_port": concat("port_code", "berth"),
        }
    )


def operator_choice_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    output: str | None = None,
    num_features: int = NUM_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
    stored_orders: str | None = None,
) -> DataFrame:
    """Train and save a classifier for whether a call uses Pelindo, then score later calls with the saved model.

    The model is a logistic regression on port, company, route and ship size. Features are hashed into ``num_features``
    dimensions, so no vocabulary is required and null or unseen values need no special handling. If training has not
    converged after ``max_iterations``, a warning is logged and the model is still used.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output = output or f"{checkpoint_dir}/operator-choice-model-{uuid4()}"
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    orders = with_features(orders)

    # Two synthetic rows with null features allow fitting on an empty training set and are negligible otherwise.
    priors = spark.tvf.explode(lit([0.0, 1.0])).toDF("label")
    training_data = (
        orders.filter(col("eta") < training_end)
        .select(
            *CHOICE_FEATURES,
            (col("category") == PELINDO_CATEGORY).cast("double").alias("label"),
        )
        .unionByName(priors, allowMissingColumns=True)
        .checkpoint()
    )
    n_examples = training_data.count()
    hasher = FeatureHasher(
        inputCols=CHOICE_FEATURES, outputCol="features", numFeatures=num_features
    )
    regression = LogisticRegression(
        regParam=CHOICE_REGULARIZATION / n_examples,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    model = Pipeline(stages=[hasher, regression]).fit(training_data)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "The choice model has not converged after %d iterations", max_iterations
        )
    model.save(output)
    log.info("Saved the model to %s", output)

    predictions = PipelineModel.load(output).transform(
        orders.filter(col("eta") >= training_end)
    )
    probability = vector_to_array(col("probability"))[1]
    clipped_probability = greatest(
        least(probability, lit(1 - MIN_PROBABILITY)), lit(MIN_PROBABILITY)
    )
    return predictions.select(
        "no_pkk", "category", clipped_probability.alias("p_pelindo")
    )


def port_stay_model(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    num_features: int = NUM_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
    stored_orders: str | None = None,
) -> DataFrame:
    """Train a length-of-stay model and score later calls, for planning departures and imputing missing times.

    The model is a ridge regression on log duration, which targets the median and is robust to mistyped dates.
    Features are hashed into ``num_features`` dimensions. If training has not converged after ``max_iterations``, a
    warning is logged and the model is still used.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    stay_hours = (unix_seconds("etd") - unix_seconds("eta")) / SECONDS_PER_HOUR
    orders = with_features(orders).withColumn(
        "stay_hours", when(stay_hours > 0, stay_hours)
    )

    # Two synthetic rows with null features yield a one-day prediction on an empty training set; negligible otherwise.
    priors = spark.tvf.explode(lit([math.log(12), math.log(48)])).toDF("label")
    training_data = (
        orders.filter((col("eta") < training_end) & col("stay_hours").isNotNull())
        .select(*STAY_FEATURES, F.log("stay_hours").alias("label"))
        .unionByName(priors, allowMissingColumns=True)
        .checkpoint()
    )
    n_examples = training_data.count()
    hasher = FeatureHasher(
        inputCols=STAY_FEATURES, outputCol="features", numFeatures=num_features
    )
    regression = LinearRegression(
        regParam=STAY_REGULARIZATION / n_examples,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    model = Pipeline(stages=[hasher, regression]).fit(training_data)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "The stay model has not converged after %d iterations", max_iterations
        )

    predictions = model.transform(orders.filter(col("eta") >= training_end))
    return predictions.select(
        "no_pkk", "stay_hours", exp("prediction").alias("predicted_hours")
    )


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 10, 1),
    stored_orders: str | None = None,
) -> DataFrame:
    """Forecast three months of order volume per port, alongside a naive baseline and the actuals.

    Per-port series are too noisy to estimate seasonality, so the forecast is top-down: the market's trailing
    three-month mean is scaled by the prior year's seasonal factors, then allocated to ports by recent market share. The
    baseline is the port's own trailing three-month mean. Neither uses orders from ``first_month`` onwards.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )
    forecast_start = lit(first_month.replace(day=1))
    month_offset = col("ahead")
    n_orders = col("n_orders")

    def sum_orders(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum(when(month_offset.between(start_offset, end_offset), n_orders)),
            lit(0),
        )

    monthly_counts = (
        orders.dropna(subset=["port_code", "order_month"])
        .groupBy(
            "port_code",
            months_between("order_month", forecast_start).cast("int").alias("ahead"),
        )
        .agg(count("*").alias("n_orders"))
        .checkpoint()
    )

    level = sum_orders(-QUARTER, -1) / QUARTER
    level_year_ago = sum_orders(-QUARTER - YEAR, -1 - YEAR) / QUARTER
    has_history = (F.min(month_offset) <= -QUARTER - YEAR) & (level_year_ago > 0)
    seasonal_factors = [
        (sum_orders(step - YEAR, step - YEAR) + SEASON_SMOOTHING)
        / (level_year_ago + SEASON_SMOOTHING)
        for step in range(QUARTER)
    ]
    weighted_orders = F.sum(
        when(month_offset < 0, n_orders * F.pow(2, month_offset / HALF_LIFE_MONTHS))
    )
    market_forecast, market_weighted_orders = monthly_counts.agg(
        array(
            [
                level * when(has_history, factor).otherwise(1)
                for factor in seasonal_factors
            ]
        ),
        weighted_orders,
    ).first()

    return (
        monthly_counts.groupBy("port_code")
        .agg(
            (weighted_orders / lit(market_weighted_orders)).alias("part_of_market"),
            level.alias("baseline_orders"),
            array([sum_orders(step, step) for step in range(QUARTER)]).alias("actuals"),
        )
        .filter(col("part_of_market").isNotNull())
        .select("*", posexplode("actuals").alias("step", "actual_orders"))
        .select(
            "port_code",
            add_months(forecast_start, "step").alias("order_month"),
            "actual_orders",
            "baseline_orders",
            (col("part_of_market") * lit(market_forecast)[col("step")]).alias(
                "forecast_orders"
            ),
        )
    )


def company_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 5,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
    stored_orders: str | None = None,
) -> DataFrame:
    """Cluster companies with k-means on order volume, ship size and Pelindo's share of their orders.

    Volume and tonnage are log-transformed, and all three features are standardized to give them equal weight.
    If k-means has not converged after ``max_iterations``, a warning is logged and the segments are still returned.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    companies = (
        orders.filter(col("company").isNotNull())
        .groupBy("company")
        .agg(
            count("*").alias("n_orders"),
            avg((col("category") == PELINDO_CATEGORY).cast("int")).alias(
                "pelindo_share"
            ),
            coalesce(avg("gt"), lit(0.0)).alias("mean_gt"),
        )
        .checkpoint()
    )
    if companies.isEmpty():
        return companies.withColumn("segment", lit(0))

    company_features = companies.withColumns(
        {"volume": F.log("n_orders"), "size": log1p("mean_gt")}
    )
    stages = [
        VectorAssembler(
            inputCols=["volume", "pelindo_share", "size"], outputCol="measures"
        ),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct companies than segments.
        KMeans(
            k=n_segments,
            seed=seed,
            maxIter=max_iterations,
            tol=1e-2,
            solver="row",
            predictionCol="segment",
        ),
    ]
    model = Pipeline(stages=stages).fit(company_features)
    if model.stages[-1].summary.numIter >= max_iterations:
        log.warning("The segments have not settled after %d iterations", max_iterations)
    return model.transform(company_features).select(*companies.columns, "segment")


def unusual_call_scores(
    spark: SparkSession, data_dir: str, stored_orders: str | None = None
) -> DataFrame:
    """Compute outlier scores for each order's tonnage, stay and timing. Most outliers are data entry errors.

    Tonnage is compared within each ship; length of stay and timing (lead time from order to departure) are compared
    within each port. Baselines use the median and quartiles, which are robust to outliers. Each metric gets a robust
    z-score, or null if its value is missing. ``score`` is the highest z-score, and ``reason`` names that metric when
    the score reaches ``OUTLIER_THRESHOLD``.
    """
    ensure_checkpoint_dir(spark)
    archive = spark.read.schema(REPORT_ROWS_SCHEMA).parquet(
        f"{data_dir}/report_rows.parquet"
    )
    verifier_lists = spark.read.schema(VERIFIER_LISTS_SCHEMA).parquet(
        f"{data_dir}/verifier_lists.parquet"
    )
    orders = (
        spark.read.parquet(stored_orders)
        if stored_orders
        else build_orders(archive, verifier_lists)
    )

    # asinh acts like a log transform but also handles negative durations, such as a departure before arrival.
    orders = orders.select(
        "no_pkk",
        "port_code",
        "ship",
        log1p("gt").alias("tonnage"),
        asinh((unix_seconds("etd") - unix_seconds("eta")) / SECONDS_PER_HOUR).alias(
            "stay"
        ),
        asinh(
            (unix_seconds("etd") - unix_seconds("ordered_at")) / SECONDS_PER_HOUR
        ).alias("timing"),
    ).checkpoint()

    quartiles = {
        metric: percentile_approx(metric, [0.25, 0.5, 0.75], 1_000)
        for metric in MIN_SPREADS
    }
    peer_quartiles = {
        metric: when(count(metric) >= MIN_PEERS, expr).alias(f"normal_{metric}")
        for metric, expr in quartiles.items()
    }
    per_ship = orders.groupBy("ship").agg(peer_quartiles["tonnage"])
    per_port = orders.groupBy("port_code").agg(
        peer_quartiles["stay"], peer_quartiles["timing"]
    )
    global_quartiles = orders.agg(
        *(expr.alias(metric) for metric, expr in quartiles.items())
    ).first()

    scores = {}
    for metric, min_spread in MIN_SPREADS.items():
        baseline = coalesce(
            f"normal_{metric}", lit(global_quartiles[metric]).cast("array<double>")
        )
        spread = greatest((baseline[2] - baseline[0]) / NORMAL_IQR, lit(min_spread))
        scores[f"{metric}_score"] = F.abs(col(metric) - baseline[1]) / spread
    top_metric = coalesce(
        *(
            when(col(f"{metric}_score") == col("score"), metric)
            for metric in MIN_SPREADS
        )
    )

    # AQE can split a skewed ship or port partition only if the other side is not already partitioned by the join key.
    return (
        orders.join(per_ship.hint("rebalance"), "ship", "left")
        .join(per_port.hint("rebalance"), "port_code", "left")
        .withColumns(scores)
        .withColumn("score", greatest(lit(0.0), *scores))
        .withColumn("reason", when(col("score") >= OUTLIER_THRESHOLD, top_metric))
        .select("no_pkk", "port_code", "ship", *scores, "score", "reason")
    )
