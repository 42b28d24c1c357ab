"""Track properties across renumbering by linking pids that share a folio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.components import connected_components
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.sources.scratch import materialise


def trace_lineages(roll: DataFrame) -> DataFrame:
    """Map each pid to the smallest pid in its lineage, with the lineage's pid and folio counts.

    A pid is linked only to the smallest pid of each of its folios. This gives the same connected
    components as linking all pairs, with just one edge per pid and folio.
    """
    pid = F.col("pid")
    lineage_pid = F.col("lineage_pid")
    pid_folios = materialise(
        roll.filter(pid.isNotNull()).select("pid", "folio").distinct()
    )
    folio_stats = (
        pid_folios.filter(F.col("folio").isNotNull())
        .groupBy("folio")
        .agg(F.min(pid).alias("first_pid"), F.count("*").alias("n_pids"))
    )
    shared_folios = with_size_stats(
        folio_stats.filter(F.col("n_pids") > 1).drop("n_pids")
    )
    edges = materialise(join_lookup(pid_folios, shared_folios, ["folio"], "left"))
    components = connected_components(edges, "pid", "first_pid").toDF(
        "pid", "lineage_pid"
    )

    # Count each folio only for its smallest pid, so summing over a lineage doesn't double count.
    is_first_pid = F.col("folio").isNotNull() & (F.coalesce("first_pid", pid) == pid)
    members = materialise(
        edges.groupBy("pid")
        .agg(F.count_if(is_first_pid).alias("own_folios"))
        .join(components, "pid", "left")
        .withColumn("lineage_pid", F.coalesce(lineage_pid, pid))
    )
    lineage_sizes = members.groupBy(lineage_pid).agg(
        F.count("*").alias("n_pids"), F.sum("own_folios").alias("n_folios")
    )
    return join_lookup(members.drop("own_folios"), lineage_sizes, ["lineage_pid"])
