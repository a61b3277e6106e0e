"""Test isotonic calibration against its closed-form solution."""

import numpy as np
import pytest

from bounceback.operators.calibration import apply_calibration, fit_calibration
from bounceback.sources.tables import create_small_df
from tests.support import as_pandas, settings

COLUMNS = {"model": "string", "proba": "double", "n": "bigint", "positives": "bigint"}


def reference_isotonic_regression(n, positives):
    """Apply the max-min formula: fit[i] = max over s <= i of min over e >= i of mean(s..e)."""
    cum_counts = np.append(0, np.cumsum(n))
    cum_positives = np.append(0, np.cumsum(positives))
    return [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(n))
    ]


def test_pooling_across_batches_and_tasks_matches_closed_form(spark):
    rng = np.random.default_rng(2)
    scores = np.linspace(0, 1, 300)
    rows = []
    risks = {"rising": scores, "falling": 1 - scores, "wavy": np.sin(9 * scores) ** 2}
    for model, risk in risks.items():
        n = rng.integers(1, 6, len(scores))
        rows += zip([model] * len(n), scores, n, rng.binomial(n, risk), strict=True)
    outcomes_df = create_small_df(spark, rows, COLUMNS)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_conf):
        result = as_pandas(apply_calibration(outcomes_df, fit_calibration(outcomes_df)))
    assert len(result) == len(rows)
    for _, group in result.sort_values("proba").groupby("model"):
        expected = reference_isotonic_regression(
            group["n"].to_numpy(), group["positives"].to_numpy()
        )
        assert group["calibrated"].tolist() == pytest.approx(expected)
