"""Quantile forests, permutation importance, feature subsets and the model store on small made-up tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitlens.operators import models as mdl
from transitlens.operators.importance import permutation_importance, with_donor
from transitlens.operators.subsets import compare_subsets


@pytest.fixture(scope="module")
def delays(spark):
    """Made-up delays that depend on ``load``, hardly on ``rain`` and not at all on ``noise``."""
    rng = np.random.default_rng(5)
    n = 6000
    frame = pd.DataFrame({"id": np.arange(n), "load": rng.uniform(0, 4, n), "rain": rng.normal(0, 1, n),
                          "noise": rng.normal(0, 1, n), "fixed": 3.0, "year": rng.choice([2024, 2025], n)})
    frame["actual_delay"] = 2 * frame["load"] + 0.2 * frame["rain"] + rng.normal(0, 1, n) * (0.5 + frame["load"])
    return spark.createDataFrame(frame)


def test_every_row_gives_its_values_once(delays):
    rows = with_donor(delays, ["id"], ["load", "noise"], bucket_rows=1000).select("own", "donor").toPandas()
    own, donor = (np.array(rows[c].tolist()) for c in ("own", "donor"))
    assert np.array_equal(own[np.lexsort(own.T)], donor[np.lexsort(donor.T)])
    assert (own != donor).any(axis=1).all()
    assert abs(np.corrcoef(own[:, 0], donor[:, 0])[0, 1]) < 0.05


def test_only_needed_features_matter(delays):
    features = ["load", "rain", "noise", "fixed"]
    model = mdl.model_pipeline("ridge", features).fit(delays)
    found = permutation_importance(model, delays, features, ["id"]).toPandas().set_index("feature")
    assert list(found["importance"].sort_values(ascending=False).index[:2]) == ["load", "rain"]
    assert found.loc["load", "importance"] > 1
    assert abs(found.loc["noise", "importance"]) < 0.01 and found.loc["fixed", "importance"] == 0

    # The same by numpy, with the donors of the operator.
    rows = with_donor(delays, ["id"], features).select("actual_delay", "own", "donor").toPandas()
    own, donor = (np.array(rows[c].tolist()) for c in ("own", "donor"))
    weights, start, actual = model.stages[-1].coefficients.toArray(), model.stages[-1].intercept, rows["actual_delay"].to_numpy()
    changed = own.copy()
    changed[:, 0] = donor[:, 0]
    rise = np.abs(changed @ weights + start - actual) - np.abs(own @ weights + start - actual)
    assert found.loc["load", "importance"] == pytest.approx(rise.mean())
    assert found.loc["load", "std_error"] == pytest.approx(rise.std(ddof=1) / len(rise) ** 0.5)

    empty = permutation_importance(model, delays.where("id < 0"), features, ["id"]).collect()
    assert len(empty) == 4 and all(r["importance"] is None for r in empty)


def test_subsets_equal_separate_fits(delays):
    sets = {"one": ["load"], "noise": ["noise", "fixed"], "all": ["load", "rain", "noise", "fixed"]}
    part = F.when(F.col("year") == 2024, "train").otherwise("holdout")
    with_gaps = delays.unionByName(delays.limit(5).withColumn("load", F.lit(None).cast("double")))
    for found in compare_subsets(with_gaps, sets, "actual_delay", part):
        model = mdl.model_pipeline("ridge", sets[found["feature_set"]]).fit(delays.where("year = 2024"))
        held = model.transform(delays.where("year = 2025"))
        want = mdl.error_summary(held).first()
        for figure in ("rmse", "mae", "r2"):
            assert found[figure] == pytest.approx(want[figure], rel=1e-6, abs=1e-9)
    with pytest.raises(ValueError):
        compare_subsets(delays.where("year = 2024"), sets, "actual_delay", part)


def test_subsets_read_rows_as_one_array(delays):
    """Rows reach Python as an array and the part's name, however many columns there are."""
    seen = []

    def kept(self, func, schema, *args):
        seen.append(self.dtypes)
        return arrow(self, func, schema, *args)

    arrow = type(delays).mapInArrow
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(delays), "mapInArrow", kept)
        compare_subsets(delays, {"all": ["load", "rain", "noise"]}, "actual_delay",
                        F.when(F.col("year") == 2024, "train").otherwise("holdout"))
    assert seen == [[("part", "string"), ("values", "array<double>")], [("values", "array<double>")]]


def test_fits_read_parts_of_bounded_size(delays):
    columns = ["load", "rain", "actual_delay"]
    one = delays.coalesce(1)
    parts = [mdl.fit_parts(one, columns, part_rows=500).rdd.glom().collect() for _ in range(2)]
    assert len(parts[0]) == 12 and max(map(len, parts[0])) < 700
    assert parts[0] == parts[1]
    assert sorted(row for part in parts[0] for row in part) == sorted(one.select(*columns).collect())
    assert mdl.fit_parts(one, columns).rdd.getNumPartitions() == 1
