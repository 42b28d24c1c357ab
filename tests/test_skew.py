"""Test joins, ranks, medians and sampling for correctness and partition balance under data skew."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger.operators.lookup import LookupTable
from lotledger.operators.medians import compute_medians
from lotledger.operators.ordering import (
    Running,
    number_rows,
    rank_descending,
    with_running_aggregates,
)
from lotledger.operators.sampling import sample_exactly
from lotledger.operators.skew import find_hot_keys, join_lookup, left_join_many_to_many
from lotledger.operators.training import training_layout
from lotledger.sources.results import create_result_table
from tests.support import (
    get_max_partition_size,
    get_physical_plan,
    session_options,
    stored_plans,
    collect_sorted_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 900 rows with many duplicate values; 300 have key 0 and 100 have a null key."""
    rng = random.Random(5)
    keys = [0] * 300 + [None] * 100 + [rng.randrange(1, 200) for _ in range(500)]
    rows = [
        (key, i, rng.choice([7, rng.randrange(-50, 50)])) for i, key in enumerate(keys)
    ]
    return create_result_table(spark, rows, "key int, serial int, value long")


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(key, f"name {key}") for key in [None, 0, *range(0, 300, 2)]]
    return create_result_table(spark, rows, "key int, name string")


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_include_null(skewed):
    assert collect_sorted_tuples(find_hot_keys(skewed, ["key"]), "key") == [
        (None,),
        (0,),
    ]
    assert find_hot_keys(skewed, ["serial"]) is None


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(skewed, lookup, how):
    expected = collect_sorted_tuples(skewed.join(lookup, "key", how))
    assert collect_sorted_tuples(join_lookup(skewed, lookup, ["key"], how)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_supports_map_columns(skewed, lookup):
    tagged_df = skewed.withColumn("tags", F.array(F.create_map("serial", "value")))
    joined_df = join_lookup(tagged_df, lookup, ["key"]).drop("tags")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup, "key")
    )


def test_only_small_lookups_are_broadcast(spark, skewed, lookup):
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed, lookup, ["key"], "left")
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            join_lookup(skewed, lookup, ["key"], "left")
        )


@pytest.mark.parametrize("n_files", [2, 20])
def test_highly_compressed_table_is_detected_as_skewed_and_not_broadcast(
    spark, tmp_path, n_files
):
    path = str(tmp_path / "one key")
    spark.range(3_000_000, numPartitions=n_files).select(
        F.lit(0).alias("key")
    ).write.parquet(path)
    hot_key_df = spark.read.parquet(path)
    unique_keys_df = spark.range(5_000_000).toDF("key")
    assert collect_sorted_tuples(find_hot_keys(hot_key_df, ["key"]), "key") == [(0,)]
    assert "Broadcast" not in get_physical_plan(
        join_lookup(unique_keys_df, hot_key_df, ["key"], "left")
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_on_either_join_side_is_split_across_partitions(spark, skewed, lookup):
    hot_key_df = skewed.filter("key = 0")
    with session_options(spark, NO_COALESCE_CONF):
        assert get_max_partition_size(join_lookup(hot_key_df, lookup, ["key"])) < 300
        assert (
            get_max_partition_size(left_join_many_to_many(lookup, hot_key_df, ["key"]))
            < 300
        )


@pytest.mark.usefixtures("as_if_large")
def test_left_join_with_hot_keys_on_both_sides(skewed):
    right_df = skewed.filter("serial % 5 = 0").select(
        "key", F.col("value").alias("other")
    )
    expected = collect_sorted_tuples(skewed.join(right_df, "key", "left"))
    assert (
        collect_sorted_tuples(left_join_many_to_many(skewed, right_df, ["key"]))
        == expected
    )


@pytest.mark.usefixtures("any_size")
def test_running_aggregates_match_window_functions(skewed):
    ordered_window = Window.partitionBy("key").orderBy("serial")
    value = F.when(F.col("value") > 40, F.col("value"))
    expected_df = skewed.select(
        "*",
        F.sum(value).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(ordered_window.rowsBetween(1, Window.unboundedFollowing)),
        F.sum(value).over(Window.partitionBy("key")),
    )
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        ["serial"],
        earlier=Running("sum", value, "before"),
        later=Running("min", value, "after"),
        total=Running("sum", value, "all"),
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


@pytest.mark.usefixtures("any_size")
def test_tied_values_get_same_rank(skewed):
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "serial",
        F.rank().over(key_window.orderBy(F.desc("value"))),
        F.count("*").over(key_window),
        F.sum("value").over(key_window),
    )
    ranked_df = rank_descending(skewed, ["key"], "value")
    assert collect_sorted_tuples(
        ranked_df, "serial", "rank", "group_rows", "group_total"
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.usefixtures("any_size")
def test_global_row_numbering_orders_nulls_first(skewed):
    numbered_rows = collect_sorted_tuples(
        number_rows(skewed, ["key", "serial"], "position")
    )
    assert [row[-1] for row in numbered_rows] == list(range(1, 901))


@pytest.mark.usefixtures("any_size")
def test_medians_are_exact(spark):
    rng = random.Random(8)
    groups = {
        None: [1, 2, 3, 10],
        "single": [-4.5],
        "equal": [3.0] * 100,
        "far apart": [-1e300, -5, 1e-300, 1e300],
        "two crowds": [1.0] * 60 + [1.001] * 60,
        "crowded": [1e6 + rng.random() * 10 ** -rng.randrange(6) for _ in range(1000)],
        "around zero": [rng.gauss(0, 1e-4) for _ in range(501)],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows += [("single", None), ("single", float("nan")), ("no values", None)]
    result_df = compute_medians(
        create_result_table(spark, rows, "key string, x double"), ["key"], "x", "median"
    )
    assert dict(result_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_median_treats_weights_as_frequencies(spark):
    weighted_df = create_result_table(
        spark, [(0, 1, 3), (0, 5, 1), (0, 9, 2)], "key int, x int, n int"
    )
    assert collect_sorted_tuples(
        compute_medians(weighted_df, ["key"], "x", "median", weight="n")
    ) == [(0, 3.0)]


@pytest.mark.usefixtures("as_if_large")
def test_sampling_is_exact_deterministic_and_unbiased_for_duplicates(spark):
    df = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("value")
    )
    sample = collect_sorted_tuples(sample_exactly(df, 1500, 9000, seed=1))
    counts = Counter(value for (value,) in sample)
    assert len(sample) == 1500
    assert counts.pop(None) == pytest.approx(500, abs=70)
    assert set(counts.values()) == {1}
    assert (
        collect_sorted_tuples(sample_exactly(df.repartition(3), 1500, 9000, seed=1))
        == sample
    )
    assert collect_sorted_tuples(sample_exactly(df, 1500, 9000, seed=2)) != sample
    assert sample_exactly(df, 10_000, 9000, seed=1).count() == 9000


def test_training_layout_is_independent_of_input_order_and_partitioning(spark):
    def collect_partition_assignments(df):
        with training_layout(df) as training_df:
            return training_df.select("id", F.spark_partition_id()).collect()

    baseline = collect_partition_assignments(spark.range(30_000))
    assert (
        collect_partition_assignments(
            spark.range(30_000).orderBy(F.desc("id")).repartition(5)
        )
        == baseline
    )
    assert max(Counter(partition_id for _, partition_id in baseline).values()) < 5_000


def test_small_key_lookup_avoids_table_shuffle(spark, lookup):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        table = LookupTable(
            spark.range(100_000).selectExpr("id AS key", "-id AS value"), ["key"]
        )
        with stored_plans() as plans:
            matched_df = table.rows_for(lookup)
    assert collect_sorted_tuples(matched_df) == [
        (key, -key) for key in range(0, 300, 2)
    ]
    assert "In(_slot" in plans[0] and "hashpartitioning" not in plans[0]
