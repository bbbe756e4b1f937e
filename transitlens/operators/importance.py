"""How much a fitted model needs each feature: its error once the feature's values change rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_donor(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], bucket_rows: int = 100_000,
               seed: int = 7) -> DataFrame:
    """Add ``own`` and ``donor``: each row's values of ``columns`` as an array, and those of a random other row.

    Rows are spread over buckets by a hash of ``keys`` and stand in the order of a second hash there; each
    takes over the values of the next one, the last those of the first. So every row gives its values once,
    no task sorts more than about ``bucket_rows`` rows, and a task that runs again finds the same donors. A
    row alone in its bucket is its own donor.
    """
    buckets = max(1, rows.count() // bucket_rows)
    spread = Window.partitionBy("_bucket").orderBy("_place", *keys)
    own = F.array(*[F.col(c).cast("double") for c in columns])
    placed = rows.withColumns({
        "own": own, "_bucket": F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(buckets)), "_place": F.xxhash64(F.lit(seed + 1), *keys)})
    donor = F.coalesce(F.lead("own").over(spread), F.first("own").over(spread))
    return placed.withColumn("donor", donor).drop("_bucket", "_place")


def permutation_importance(model: PipelineModel, rows: DataFrame, features: Sequence[str], keys: Sequence[str],
                           label: str = "actual_delay", bucket_rows: int = 100_000, seed: int = 7) -> DataFrame:
    """Rise of the mean absolute error when one feature takes the values of other rows; one row a feature.

    The last stage of ``model`` must predict from the vector of ``features``, in their order. All rows with
    a label count. Returns feature, importance (in units of the label, about 0 for a feature that the model
    doesn't need) and std_error of that mean. Without any row both are null.
    """
    regressor = model.stages[-1]
    known = with_donor(rows.where(F.col(label).isNotNull()), keys, features, bucket_rows, seed).select(
        F.col(label).alias("_actual"), "own", "donor", array_to_vector("own").alias(regressor.getFeaturesCol()))
    usual = regressor.transform(known).select(
        F.abs(F.col(regressor.getPredictionCol()) - F.col("_actual")).alias("_usual"), "_actual", "own", "donor")
    places = F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))).alias("_feature")
    mixed = F.transform("own", lambda value, i: F.when(i == F.col("_feature"), F.get("donor", i)).otherwise(value))
    changed = regressor.transform(usual.select("*", places).select(
        "_feature", "_actual", "_usual", array_to_vector(mixed).alias(regressor.getFeaturesCol())))
    rise = F.abs(F.col(regressor.getPredictionCol()) - F.col("_actual")) - F.col("_usual")
    found = changed.groupBy("_feature").agg(F.avg(rise).alias("importance"), (F.stddev_samp(rise) / F.sqrt(F.count(rise))).alias("std_error"))
    names = rows.sparkSession.createDataFrame(list(enumerate(features)), "_feature int, feature string")
    return names.join(found, "_feature", "left").select("feature", "importance", "std_error")
