"""Run all or selected stages of the study, writing to an output folder."""

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.plans.forecast.outlook import predicted_column
from lotledger.plans.prices.panel import adjusted_column
from lotledger.plans.study.folder import StudyFolder
from lotledger.plans.study.inputs import StudyInputs
from lotledger.plans.study.stages import (
    STAGES,
    StageContext,
    anchor_prices_table_name,
    forecast_table_name,
    predictions_table_name,
)
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.files import Location
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def run_study(
    inputs: StudyInputs,
    folder: StudyFolder,
    settings: StudySettings = DEFAULTS,
    *,
    stages: Collection[str] = tuple(STAGES),
    resume: bool = False,
) -> list[str]:
    """Run the given stages in pipeline order and return the names of those that ran.

    Each stage reads the stored output of its upstream stages, so any stage can be run alone. All
    inputs are opened first, so a missing file or column fails the run before anything is
    overwritten. With ``resume``, a stage is skipped if it already completed with the same inputs,
    settings and upstream runs.

    To prevent stale reads, running a stage invalidates its downstream stages, and a stage rejects
    tables that were built with different settings.
    """
    unknown_stages = sorted(set(stages) - set(STAGES))
    if unknown_stages:
        raise ValueError(f"unknown stages {unknown_stages}; choose from {list(STAGES)}")
    selected_stages = {name: stage for name, stage in STAGES.items() if name in stages}
    spark = folder.spark
    stage_inputs = {
        name: [
            *stage.inputs,
            *(key for key in stage.optional_inputs if getattr(inputs, key)),
        ]
        for name, stage in selected_stages.items()
    }
    input_dfs = {
        key: inputs.open(spark, key) for keys in stage_inputs.values() for key in keys
    }

    executed_stages = []
    for name, stage in selected_stages.items():
        input_files = (Location(spark, inputs.path(key)) for key in stage_inputs[name])
        sources = {
            "settings": _serialise_stage_settings(name, settings),
            "format": folder.table_format,
            **{file.path: file.fingerprint() for file in input_files},
            **{
                f"{upstream} stage": folder.run_of(
                    upstream, _serialise_stage_settings(upstream, settings)
                )
                for upstream in stage.after
            },
        }
        if resume and folder.is_current(name, sources):
            log.info("Reusing the %s stage", name)
            continue
        log.info("Running the %s stage", name)
        for other_stage in STAGES:
            if name in _get_upstream_stages(other_stage):
                folder.forget(other_stage)
        with scratch_scope(), folder.running(name, sources) as output:
            stage.run(StageContext(input_dfs, folder, output, settings))
        executed_stages.append(name)
    return executed_stages


def list_output_tables(settings: StudySettings = DEFAULTS) -> list[str]:
    """List the row-level tables that a study produces for downstream stages and users."""
    return [
        "inflation_rate",
        "adjusted_prices",
        anchor_prices_table_name(settings),
        "all_years",
        "addresses",
        predictions_table_name(settings),
        forecast_table_name(settings),
        "coordinates",
    ]


def build_table_inventory(
    folder: StudyFolder, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Count the rows and distinct pids in each stored output table of a completed study."""
    table_bits = {
        name: 1 << index for index, name in enumerate(list_output_tables(settings))
    }

    def read_tagged_pids(name: str) -> DataFrame:
        df = folder.read(name)
        pid = F.col("pid") if "pid" in df.columns else F.lit(None).cast("string")
        return df.select(F.lit(table_bits[name]).alias("bit"), pid.alias("pid"))

    pids_df = reduce(DataFrame.union, map(read_tagged_pids, table_bits))
    row_counts_df = pids_df.groupBy("bit").agg(F.count("*").alias("n_rows"))
    # The tables share most pids, so deduplicate by pid and track table membership in a bitmask.
    bitmasks_df = (
        pids_df.filter(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.bit_or("bit").alias("bits"))
    )
    pid_counts_df = (
        bitmasks_df.groupBy("bits")
        .count()
        .withColumn("bit", F.explode(F.lit(list(table_bits.values()))))
        .filter(F.col("bits").bitwiseAND(F.col("bit")) > 0)
        .groupBy("bit")
        .agg(F.sum("count").alias("n_pids"))
    )
    tables_df = create_result_table(
        folder.spark, table_bits.items(), "table_name string, bit int"
    )
    return (
        tables_df.join(row_counts_df, "bit", "left")
        .join(pid_counts_df, "bit", "left")
        .drop("bit")
        .fillna(0)
    )


def build_area_overview(
    folder: StudyFolder, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Summarise a completed study's stored prices, locations and forecasts by postal area."""
    prices_by_fsa, locations_by_fsa, forecasts_by_fsa = (
        folder.read(name).groupBy("fsa")
        for name in ("all_years", "coordinates", forecast_table_name(settings))
    )
    summary_dfs = [
        prices_by_fsa.agg(
            F.count("*").alias("n_rows"),
            F.avg(adjusted_column(settings.anchor_year)).alias("avg_adjusted"),
        ),
        locations_by_fsa.agg(
            F.count("*").alias("n_locations"),
            F.count_if(F.col("tier") == "unresolved").alias("n_unresolved"),
        ),
        forecasts_by_fsa.agg(
            F.count("*").alias("n_model"),
            F.min("fsa_index").alias("fsa_index"),
            F.avg(predicted_column(settings.forecast_year)).alias("forecast_mean"),
        ),
    ]
    overview_df = reduce(lambda acc, df: acc.join(df, "fsa", "left"), summary_dfs)
    return overview_df.fillna(0, ["n_locations", "n_unresolved", "n_model"])


def _get_upstream_stages(name: str) -> set[str]:
    return set(STAGES[name].after).union(*map(_get_upstream_stages, STAGES[name].after))


def _serialise_stage_settings(name: str, settings: StudySettings) -> str:
    """Serialise the settings that a stage's tables depend on, including upstream settings."""
    fields = {
        field
        for stage in {name, *_get_upstream_stages(name)}
        for field in STAGES[stage].settings
    }
    return ", ".join(
        f"{field}={getattr(settings, field)!r}" for field in sorted(fields)
    )
