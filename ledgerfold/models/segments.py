"""Behavioural client segmentation using k-means on balance, cash-flow and debt features."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerfold.folders import Folder
from ledgerfold.functions.totals import signed_log
from ledgerfold.models.classifier import assemble_feature_vector
from ledgerfold.scratch import materialize

FEATURES = (
    "customer_avg_account_balance_30d",
    "customer_total_txn_count_30d",
    "customer_credit_txn_amount_30d",
    "customer_debit_txn_amount_30d",
    "customer_salary_inflow_30d",
    "customer_total_loan_amount_active",
    "customer_standing_order_amount_monthly",
)
MODEL_FILE = "segments.json"

Point = list[float]


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and cluster centres of a fitted segmentation model.

    Features are scaled as ``(signed_log(feature) - offset) * factor`` and each client is assigned to the nearest of
    ``centres``. K-means stops slightly before full convergence, so the actual segment ``means`` are stored as well.
    """

    offsets: Point
    factors: Point
    centres: list[Point]
    means: list[Point]


def fit_segments(
    customers: DataFrame, model_folder: str, num_segments: int = 6
) -> DataFrame:
    """Fit and save the segmentation model, then return each client's segment and distance to the segment mean."""
    customers = materialize(customers.select("client_id", *FEATURES))
    offsets, factors = _fit_scaling(customers)
    scaled_df = _scale_features(customers, offsets, factors)
    centres = [[0.0] * len(FEATURES)]
    # K-means fails if k exceeds the number of distinct points. The HLL sketch is exact at such low cardinality.
    distinct_count = scaled_df.agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*FEATURES)))
    ).first()[0]
    if distinct_count > 1:
        vectors = scaled_df.select(
            assemble_feature_vector([col(name) for name in FEATURES])
        )
        kmeans_model = KMeans(
            k=min(num_segments, distinct_count), seed=0, maxIter=100, tol=1e-3
        ).fit(vectors)
        centres = sorted(centre.tolist() for centre in kmeans_model.clusterCenters())
    means_by_segment = dict(
        _with_segment(scaled_df, centres)
        .groupBy("segment")
        .agg(array(*map(avg, FEATURES)))
        .collect()
    )
    means = [
        means_by_segment.get(segment, centre) for segment, centre in enumerate(centres)
    ]
    model = SegmentModel(offsets, factors, centres, means)
    Folder(customers.sparkSession, model_folder).create_json(MODEL_FILE, asdict(model))
    return assign_segments(customers, model_folder)


def assign_segments(customers: DataFrame, model_folder: str) -> DataFrame:
    """Assign each client to a segment using a saved model and compute the distance to the segment mean."""
    model = SegmentModel(
        **Folder(customers.sparkSession, model_folder).read_json(MODEL_FILE)
    )
    assigned_df = _with_segment(
        _scale_features(customers, model.offsets, model.factors), model.centres
    )
    segment_mean = get(lit(model.means), "segment")
    distance = sqrt(
        _squared_distance([segment_mean[axis] for axis in range(len(FEATURES))])
    )
    return assigned_df.select("client_id", "segment", distance.alias("distance"))


def _fit_scaling(customers: DataFrame) -> tuple[Point, Point]:
    """Return offsets and factors that scale each feature to zero mean and unit variance, or to 0 if it is constant."""
    values = [signed_log(col(name)) for name in FEATURES]
    offsets = [zeroifnull(avg(value)) for value in values]
    factors = [
        zeroifnull(when(F.min(value) < F.max(value), stddev_pop(value) ** -1))
        for value in values
    ]
    return tuple(customers.agg(array(offsets), array(factors)).first())


def _scale_features(customers: DataFrame, offsets: Point, factors: Point) -> DataFrame:
    scaling = zip(FEATURES, offsets, factors)
    return customers.withColumns(
        {
            name: (signed_log(col(name)) - offset) * factor
            for name, offset, factor in scaling
        }
    )


def _squared_distance(point: Point | list[Column]) -> Column:
    return sum(
        (col(name) - coordinate) ** 2 for name, coordinate in zip(FEATURES, point)
    )


def _with_segment(scaled_df: DataFrame, centres: list[Point]) -> DataFrame:
    distances_df = scaled_df.withColumn(
        "distances", array(*map(_squared_distance, centres))
    )
    return distances_df.withColumn(
        "segment", array_position("distances", array_min("distances")).cast("int") - 1
    )
