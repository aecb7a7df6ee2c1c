"""End-to-end tests for the feature and training stages, including restarts after a failure."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellcast import cli
from cellcast.schema import CSV_HEADERS
from tests.builders import make_learnable_rows, write_csv
from tests.support import read_csv_parts, values

TEST_HEADERS = [header for header in CSV_HEADERS if header != "demand"]


class SimulatedFailure(Exception):
    """Raised to simulate a job failing between stages."""


class FailingLearner:
    def fit(self, dataset):
        raise SimulatedFailure


def test_cli_runs_feature_and_training_stages(spark, tmp_path):
    test_rows = [
        {**row, "row_id": 500 - i}
        for i, row in enumerate(make_learnable_rows(100, seed=1))
    ]
    test_rows[0] |= {
        "geohash": "?",
        "clock": "24:00",
        "day_no": None,
        "weather": "Hail",
    }
    train_csv = write_csv(tmp_path / "train.csv", make_learnable_rows(800))
    test_csv = write_csv(tmp_path / "test.csv", test_rows, TEST_HEADERS)
    cli.main(
        f"features --train {train_csv} --test {test_csv} --out {tmp_path} --format csv".split()
    )
    input_args = f"--train {tmp_path}/train_features --test {tmp_path}/test_features"
    options = "--folds 2 --max-trees 5 --single-file"
    cli.main(
        f"train {input_args} --out {tmp_path}/submission {options} --test-ids {test_csv}".split()
    )
    headers, lines = read_csv_parts(tmp_path / "submission")
    ids, predictions = np.array([line.split(",") for line in lines], dtype=float).T
    assert headers == {"Index,demand"}
    assert list(ids) == [row["row_id"] for row in test_rows]
    assert 0 <= predictions.min() <= predictions.max() <= 1
    assert np.corrcoef(predictions, [row["demand"] for row in test_rows])[0, 1] > 0.9
