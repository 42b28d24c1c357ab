"""Tests for how the forecast stage prepares the forest's input."""

from unittest.mock import Mock, patch

import pytest

from lotledger import StudySettings
from lotledger.plans.study import stages
from lotledger.sources.scratch import materialise
from tests.support import SimulatedCrash


def test_forest_input_is_materialised_and_sorted_by_area_and_price(spark):
    settings = StudySettings()
    price_exprs = (
        f"pmod(xxhash64(id), 1000) AS price_{year}" for year in settings.years
    )
    key_exprs = ["string(id) AS pid", "string(id) AS folio"]
    columns = [*key_exprs, *price_exprs, "1990 AS year_built", "string(id % 3) AS fsa"]
    panel_df = materialise(spark.range(50, numPartitions=1).selectExpr(*columns))
    context = stages.StageContext(
        {}, Mock(read=lambda name: panel_df), Mock(), settings
    )
    with patch.object(
        stages, "fit_and_predict", side_effect=SimulatedCrash
    ) as mock_fit, pytest.raises(SimulatedCrash):
        stages.STAGES["forecast"].run(context)
    input_df = mock_fit.call_args.args[0]
    sort_keys = [(row.fsa, row.price_2023, row.row_id) for row in input_df.collect()]
    assert (
        sort_keys == sorted(sort_keys)
        and len({row_id for *_, row_id in sort_keys}) == 50
    )
    assert not set(input_df.inputFiles()) & set(panel_df.inputFiles())
