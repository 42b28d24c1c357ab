"""Test the study pipeline stages and the CLI on delimited input files."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from lotledger import ForestSettings, InputError, StudySettings
from lotledger.cli import main
from lotledger.definitions import load_sql_definition
from lotledger.plans.prices.panel import select_panel_overview
from lotledger.plans.study.folder import StudyFolder
from lotledger.plans.study.inputs import StudyInputs
from lotledger.plans.study.queries import study_from_settings
from lotledger.plans.study.runner import run_study, build_table_inventory
from lotledger.sources.tables import table_path
from tests.support import (
    EXPORT_HEADER,
    SimulatedCrash,
    assert_same_rows,
    make_export_line,
    collect_dicts,
    run_duckdb_query,
    stop_before_marker,
    collect_sorted_tuples,
)

SETTINGS = StudySettings(sample_size=100, forest=ForestSettings(trees=5))
FILES = {
    "cpi": ("cpi_monthly", ","),
    "roll": ("tax_report", ";"),
    "registry": ("address_registry", ";"),
    "gazetteer": ("gazetteer", ","),
    "stations": ("transit_stations", ","),
}


@pytest.fixture(scope="module")
def inputs(small_data, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, (table_name, delimiter) in FILES.items():
        table = pq.read_table(table_path(small_data, table_name))
        table = table.rename_columns([column.upper() for column in table.column_names])
        options = pyarrow.csv.WriteOptions(delimiter=delimiter)
        pyarrow.csv.write_csv(table, raw_dir / f"{name}.csv", options)
    return StudyInputs(**{name: str(raw_dir / f"{name}.csv") for name in FILES})


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("study")
    path_args = [f"--{name}={inputs.path(name)}" for name in FILES]
    options = [f"--output={output_dir}", "--sample-size=100", "--trees=5"]
    assert main(["study", *path_args, *options], spark) == 0
    return output_dir


@pytest.fixture
def folder(spark, finished, tmp_path) -> StudyFolder:
    return StudyFolder(spark, str(shutil.copytree(finished, tmp_path / "copy")))


def test_output_tables_match_sql_definitions(folder, small_data):
    outputs = {
        "study_inventory": build_table_inventory(folder),
        "inflation_rates": folder.read("inflation_rate"),
        "price_panel": select_panel_overview(folder.read("price_panel")),
        "property_coordinates": folder.read("coordinates").drop("adjusted_2023"),
        "fsa_price_report": folder.read("fsa_price_report"),
        "year_built_report": folder.read("year_built_report"),
    }
    for name, df in outputs.items():
        assert_same_rows(
            collect_dicts(df), run_duckdb_query(small_data, load_sql_definition(name))
        )


def test_analysis_uses_all_rows_and_samples_only_chart_data(folder, small_data):
    sql = """SELECT * FROM
        (SELECT count(*) AS trend_rows, regr_slope(adjusted_price, year) AS slope,
                regr_intercept(adjusted_price, year) AS intercept FROM adjusted_prices_long),
        (SELECT count(distance + adjusted_2023) AS n_pairs,
                corr(distance, adjusted_2023) AS distance_r FROM station_distance_degrees)"""
    expected = run_duckdb_query(
        small_data, sql, ["adjusted_prices_long", "station_distance_degrees"]
    )
    analysis_df = folder.read("price_analysis").drop("p_value", "significant")
    assert_same_rows(collect_dicts(analysis_df), expected)
    assert folder.read("trend_points").count() == 100


def test_model_summary_matches_saved_predictions(folder):
    summary = folder.read("model_summary").first()
    predictions = folder.read("predictions_2023").toPandas().predicted_2023
    assert summary.n_rows == len(predictions) == folder.read("accuracy_points").count()
    assert summary.predicted_median == pytest.approx(predictions.median())
    assert folder.read("forecast_preview").count() == 1
    scores = folder.read("validation_scores").where("scope = 'all'").first()
    assert scores.n_valid == folder.read("validation_pairs").count()


def test_resume_reruns_only_incomplete_stages(folder, inputs):
    assert run_study(inputs, folder, SETTINGS, resume=True) == []
    with stop_before_marker("_stages/geocode.json", passes=1), pytest.raises(
        SimulatedCrash
    ):
        run_study(inputs, folder, SETTINGS, stages=["geocode"])
    with pytest.raises(InputError, match="no finished stage"):
        folder.read("coordinates")
    with pytest.raises(InputError, match="the geocode stage has not finished"):
        run_study(inputs, folder, SETTINGS, stages=["analysis"])

    panel_files = folder.locate("all_years").names()
    assert run_study(inputs, folder, SETTINGS, resume=True) == ["geocode", "analysis"]
    assert folder.locate("all_years").names() == panel_files


def test_resume_reruns_stage_when_inputs_settings_or_outputs_change(spark, tmp_path):
    cpi_path = tmp_path / "cpi.csv"
    folder = StudyFolder(spark, str(tmp_path / "out"))

    def run_if_stale(settings=SETTINGS):
        inputs = StudyInputs(cpi=str(cpi_path))
        return (
            run_study(inputs, folder, settings, stages=["inflation"], resume=True) != []
        )

    cpi_path.write_text("date,V1,V2\n2019-01-01,100,1\n2020-01-01,110,2\n")
    assert run_if_stale() and not run_if_stale()
    cpi_path.write_text("date,V1,V2\n2019-01-01,100,1\n2020-01-01,150,2\n\nNOTES\n")
    assert run_if_stale() and collect_sorted_tuples(folder.read("inflation_rate")) == [
        (2020, 50.0)
    ]
    changed_settings = replace(SETTINGS, cpi_series="V2")
    assert run_if_stale(changed_settings) and collect_sorted_tuples(
        folder.read("inflation_rate")
    ) == [(2020, 100.0)]
    Path(folder.locate("inflation_rate").path, "stray.csv").write_text(
        "year,inflation_rate\n"
    )
    assert run_if_stale(changed_settings)


def test_output_tables_can_be_written_as_csv(spark, inputs, small_data, tmp_path):
    folder = StudyFolder(spark, str(tmp_path), "csv")
    run_study(inputs, folder, stages=["inflation", "panel", "geocode"])
    coordinates = collect_dicts(folder.read("coordinates").drop("adjusted_2023"))
    assert_same_rows(
        coordinates,
        run_duckdb_query(small_data, load_sql_definition("property_coordinates")),
    )
    assert not list(tmp_path.glob("*.parquet"))


def test_missing_input_or_columns_fail_before_writing(spark, inputs, tmp_path, capsys):
    assert main(["study", f"--cpi={inputs.cpi}", f"--output={tmp_path}"], spark) == 1
    assert "no path was given for the input 'roll'" in capsys.readouterr().err
    with pytest.raises(InputError, match="lacks the columns: lat, lon"):
        run_study(
            replace(inputs, stations=inputs.cpi), StudyFolder(spark, str(tmp_path))
        )
    assert not list(tmp_path.iterdir())


def test_saved_model_scores_newer_tax_roll(spark, inputs, finished, tmp_path):
    path_args = [
        f"--model={finished}/forest",
        f"--roll={inputs.roll}",
        f"--output={tmp_path}",
    ]
    assert main(["score", *path_args, "--newest-year=2024"], spark) == 0
    assert spark.read.parquet(str(tmp_path)).where("predicted_2025 > 0").count() > 100


def test_cli_loads_and_publishes_export_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{EXPORT_HEADER}\n{make_export_line(pid='A', report_year=2025)}\n"
    )
    roll_dir = tmp_path / "roll"
    load_args = [
        f"--delivery={tmp_path}/a.csv",
        f"--output={roll_dir}",
        f"--quarantine={tmp_path}/bad",
    ]
    assert main(["load", *load_args], spark) == 0
    assert (
        main(["publish", f"--roll={roll_dir}", f"--output={tmp_path}/text"], spark) == 0
    )
    (published_file,) = tmp_path.glob("text/year=2025/*.csv")
    assert published_file.read_text().upper() == (tmp_path / "a.csv").read_text()


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "report_year_counts" in capsys.readouterr().out
    assert (
        main(["query", "report_year_counts", small_data, f"--output={tmp_path}"], spark)
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() > 4


def test_study_with_different_years_recomputes_outputs_without_gazetteer(
    spark, small_data, folder
):
    output_dir = str(Path(folder.locate("coordinates").path).parent)
    areas = (
        study_from_settings(spark, small_data, output_dir).toPandas().sort_values("fsa")
    )
    sql = """SELECT b.fsa, count(*) AS n_rows,
                    count(a.previous_price + a.price + b.price + b.year_built) AS n_model
             FROM priced_roll b LEFT JOIN priced_roll a
               ON a.pid = b.pid AND a.report_year = 2021 AND a.is_studied
             WHERE b.report_year = 2022 AND b.is_studied AND b.fsa NOTNULL GROUP BY 1 ORDER BY 1"""
    expected = run_duckdb_query(small_data, sql, ["priced_roll"])
    assert areas[["fsa", "n_rows", "n_model"]].to_dict("records") == expected
    modelled_areas = areas[areas.n_model > 0]
    assert list(modelled_areas.fsa_index) == list(range(len(modelled_areas)))
    assert (areas.forecast_mean.notna() == (areas.n_model > 0)).all()
    tier_counts = dict(folder.read("coordinates").groupBy("tier").count().collect())
    assert tier_counts.keys() == {"registry", "unresolved"}
    assert tier_counts["unresolved"] == areas.n_unresolved.sum()
    assert "fsa_index" in folder.read("predictions_2022").columns
    with pytest.raises(InputError, match="no finished stage"):
        folder.read("forecast_2024")


def test_stage_rejects_tables_built_with_different_settings(folder, inputs):
    changed_settings = replace(SETTINGS, base_year=2020)
    with pytest.raises(InputError, match="the panel stage must run again"):
        run_study(inputs, folder, changed_settings, stages=["geocode"])
    run_study(inputs, folder, changed_settings, stages=["inflation"])
    with pytest.raises(InputError, match="no finished stage"):
        folder.read("model_summary")
