"""Corrections to the roll, which may arrive late, duplicated or out of order.

The most recently issued correction takes precedence, with ties broken by the higher update id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.prices import current_price
from lotledger.operators.ordering import (
    Running,
    top_n_per_group,
    with_running_aggregates,
)
from lotledger.operators.skew import join_lookup
from lotledger.sources.batches import BatchTable

KEY = ["pid", "report_year"]
PRECEDENCE_COLUMNS = ["issued_at", "update_id"]
CORRECTED_COLUMNS = [
    "zoning_classification",
    "to_civic_number",
    "street_name",
    "property_postal_code",
    "current_land_value",
    "current_improvement_value",
    "year_built",
]


def is_upsert() -> Column:
    """Check whether an update is an upsert."""
    return F.col("change_type") == "upsert"


def is_valid_update() -> Column:
    """Check whether an update has a non-null key and a supported change type."""
    has_key = F.col("pid").isNotNull() & F.col("report_year").isNotNull()
    return has_key & F.col("change_type").isin("upsert", "delete")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each key."""
    latest_first = [F.desc(name) for name in PRECEDENCE_COLUMNS]
    return top_n_per_group(
        updates.filter(is_valid_update()), KEY, latest_first, 1, "nth"
    ).drop("nth")


class CorrectedRoll:
    """A versioned roll table into which corrections are merged.

    Each merge writes a new version alongside the earlier ones, so an interrupted merge leaves the
    table unchanged. The latest update per key is also retained, including delete tombstones, so
    a stale update in a later merge has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = BatchTable(spark, f"{path}/versions")
        self._winners = BatchTable(spark, f"{path}/winners")
        self._quarantine = BatchTable(spark, f"{path}/quarantine")

    def start_from(self, roll: DataFrame) -> None:
        """Write the uncorrected roll as the initial version, unless it already exists."""
        null_update_id = F.lit(None).cast("bigint").alias("update_id")
        self._versions.write(
            0, roll.select(*KEY, *CORRECTED_COLUMNS, null_update_id), "report_year"
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert and delete rows by key, and quarantine invalid updates."""
        original = self.rows().filter(F.col("update_id").isNull())
        self._quarantine.append(updates.filter(~is_valid_update().eqNullSafe(True)))

        candidates = updates.select(
            *KEY, *PRECEDENCE_COLUMNS, "change_type", *CORRECTED_COLUMNS
        )
        if self._winners.batches():
            candidates = candidates.unionByName(self._winners.read_latest())
        self._winners.append(get_latest_updates(candidates))

        latest_updates = self._winners.read_latest()
        unchanged = join_lookup(original, latest_updates.select(*KEY), KEY, "left_anti")
        upserted = latest_updates.filter(is_upsert()).select(*original.columns)
        self._versions.append(unchanged.unionByName(upserted), "report_year")

    def rows(self) -> DataFrame:
        """Return the current rows. ``update_id`` identifies each row's source update, if any."""
        return self._versions.read_latest()

    def quarantined(self) -> DataFrame:
        """Return the invalid updates from all merges, deduplicated by ``update_id``."""
        return self._quarantine.read().dropDuplicates(["update_id"])


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per valid upsert.

    Each version is valid until the next upsert or delete for the same key.
    """
    events = (
        updates.filter(is_valid_update())
        .select(
            *KEY, *PRECEDENCE_COLUMNS, "change_type", current_price().alias("price")
        )
        .distinct()
    )
    sequenced_events = with_running_aggregates(
        events,
        KEY,
        PRECEDENCE_COLUMNS,
        earlier_versions=Running("sum", is_upsert().cast("int"), "before"),
        valid_to=Running("min", F.col("issued_at"), "after"),
    )
    return sequenced_events.filter(is_upsert()).select(
        "update_id",
        *KEY,
        (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int").alias("version_no"),
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        "price",
    )
