"""Tests for row counts and distinct PID counts of study output tables."""

from unittest.mock import Mock

from lotledger.plans.study.runner import list_output_tables, build_table_inventory
from lotledger.sources.results import create_result_table
from tests.support import collect_sorted_tuples


def test_inventory_counts_pids_per_table_with_shared_group_by(spark, capsys):
    pids_by_table = {name: [] for name in list_output_tables()}
    pids_by_table |= {
        "all_years": ["a", "a", "b", None],
        "addresses": ["b", "c"],
        "coordinates": [None],
    }
    tables = {
        name: create_result_table(spark, zip(pids), "pid string")
        for name, pids in pids_by_table.items()
    }
    tables["inflation_rate"] = spark.range(4)
    inventory_df = build_table_inventory(Mock(spark=spark, read=tables.get))
    expected = {
        name: (len(pids), len(set(pids) - {None}))
        for name, pids in pids_by_table.items()
    }
    expected["inflation_rate"] = (4, 0)
    assert collect_sorted_tuples(inventory_df) == sorted(
        (name, *counts) for name, counts in expected.items()
    )

    inventory_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    pid_shuffles = [line for line in shuffles if "pid#" in line]
    assert pid_shuffles and all(line.count("#") == 1 for line in pid_shuffles)
