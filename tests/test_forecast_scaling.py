"""How the work of fitting and of scoring a stream is divided, which never changes a forecast."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from lotledger import ForestSettings, StudySettings
from lotledger.operators import training
from lotledger.plans.forecast.models import fit_forest
from lotledger.plans.forecast.outlook import predict_year
from lotledger.sources.scratch import materialise
from lotledger.streaming import corrections
from lotledger.streaming.arrivals import read_update_stream
from tests.support import (
    create_arrow_table,
    make_assessment,
    make_correction,
    create_input_df,
    collect_sorted_tuples,
)

SETTINGS = StudySettings(forest=ForestSettings(trees=20, max_depth=5))


@pytest.fixture(scope="module")
def rows(spark):
    prices = (
        f"9000 * (id + pmod(xxhash64(id, {y}), 90)) AS price_{y}"
        for y in SETTINGS.years
    )
    others = [
        "string(id) AS pid",
        "1990 AS year_built",
        "'Z0A' AS fsa",
        "'train' AS split_name",
    ]
    return materialise(spark.range(400, numPartitions=1).selectExpr(*others, *prices))


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, SETTINGS)


def test_many_rows_grow_the_same_forest_in_narrower_passes(rows, forest):
    with patch.multiple(training, _NARROW_PASSES_FROM=400, _FULL_NODES_PER_PASS=5):
        narrow = fit_forest(rows, SETTINGS).pipeline.stages[-1]
    wide = forest.pipeline.stages[-1]
    assert (narrow.getMaxMemoryInMB(), wide.getMaxMemoryInMB()) == (1, 256)
    assert narrow.toDebugString.splitlines()[1:] == wide.toDebugString.splitlines()[1:]


def test_passes_widen_with_the_bins_up_to_a_bound():
    widths = [
        training.estimate_pass_memory_mb(10**7, n_bins)
        for n_bins in (1, 6000, 12_000, 10**6)
    ]
    assert widths == [1, 28, 55, 256]


@pytest.mark.usefixtures("as_if_large")
def test_a_batch_is_scored_by_as_many_tasks_as_its_rows_need(
    spark, rows, forest, tmp_path
):
    known = rows.collect()
    earlier = [
        make_assessment(r.pid, y, r[f"price_{y}"])
        for r in known
        for y in (2020, 2021, 2022)
    ]
    roll = create_input_df(spark, "tax_report", earlier)
    landing = str(tmp_path / "updates.parquet")
    updates = [make_correction(int(r.pid), r.pid, 0, r.price_2023) for r in known]
    pq.write_table(create_arrow_table("tax_updates", updates), landing)
    expected = collect_sorted_tuples(
        predict_year(forest, rows, 2024), "pid", "predicted_2024"
    )

    def files_written(folder):
        forecasts = corrections.CorrectedForecasts(spark, str(folder))
        forecasts.start(
            read_update_stream(spark, landing), roll, forest
        ).awaitTermination()
        assert (
            collect_sorted_tuples(forecasts.rows(), "pid", "predicted_2024") == expected
        )
        return len(forecasts.rows().inputFiles())

    assert files_written(tmp_path / "few") == 1
    with patch.object(corrections, "_ROWS_PER_SCORING_TASK", 150):
        assert files_written(tmp_path / "many") == 3
