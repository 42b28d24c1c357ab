"""Streaming aggregations, geocoding, alerts and forecasts for assessment corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.functions.addresses import house_number, postal_area
from lotledger.functions.prices import current_price, percent_change
from lotledger.operators.lookup import LookupTable
from lotledger.operators.skew import join_lookup
from lotledger.plans.forecast.features import sort_for_scoring, label_column
from lotledger.plans.forecast.models import PriceModel
from lotledger.plans.forecast.outlook import (
    predict_year,
    predicted_column,
    get_recent_prices,
)
from lotledger.plans.geo.geocoding import Gazetteer, geocode
from lotledger.plans.geo.registry import ADDRESS_KEY, deduplicate_address_points
from lotledger.plans.roll.corrections import (
    KEY,
    PRECEDENCE_COLUMNS,
    is_upsert,
    is_valid_update,
)
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.streaming.sinks import AppendOnlyTable, KeyedTable, deduplicate_updates

LATE_AFTER_HOURS = 168
ALERT_ABOVE_PCT = 25

# Each task deserialises the whole model before scoring; this many rows amortise that cost.
_ROWS_PER_SCORING_TASK = 50_000


class LatestAssessments(KeyedTable):
    """The latest corrected price per property and year. Deleted keys remain as tombstones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, KEY)

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that tracks the latest correction per key."""
        valid_df = updates.filter(is_valid_update()).select(
            *KEY,
            *PRECEDENCE_COLUMNS,
            (~is_upsert()).alias("deleted"),
            F.when(is_upsert(), current_price()).alias("price"),
        )
        latest_update = F.max(F.struct(*PRECEDENCE_COLUMNS, "deleted", "price"))
        grouped_updates = deduplicate_updates(valid_df).groupBy(*KEY)
        latest_df = grouped_updates.agg(
            F.count("*").alias("n_updates"),
            *(
                latest_update[name].alias(name)
                for name in ("update_id", "deleted", "price")
            ),
        )
        return self.follow(latest_df, every)


class DailyCorrections(KeyedTable):
    """Upsert counts per issue date and postal area, with the mean price of on-time upserts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ["issue_date", "fsa"])

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that aggregates upserts by issue date and postal area.

        Lateness is derived from each update's ``issued_at`` and ``received_at``. A watermark would
        make it depend on batch boundaries, and would drop the late updates that must be counted.
        """
        deadline = F.col("issued_at") + F.make_dt_interval(
            hours=F.lit(LATE_AFTER_HOURS)
        )
        upserts_df = updates.filter(
            is_upsert() & (F.col("property_postal_code") != "")
        ).select(
            "update_id",
            F.col("issued_at").cast("date").alias("issue_date"),
            postal_area().alias("fsa"),
            (F.col("received_at") > deadline).alias("late"),
            current_price().alias("price"),
        )
        is_late = F.col("late")
        grouped_updates = deduplicate_updates(upserts_df).groupBy("issue_date", "fsa")
        daily_stats_df = grouped_updates.agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.avg(F.when(~is_late, F.col("price"))).alias("avg_price"),
        )
        return self.follow(daily_stats_df, every)


class LocatedCorrections(AppendOnlyTable):
    """Upserts geocoded to one point each using the registry, with the gazetteer as fallback."""

    def start(
        self,
        updates: DataFrame,
        entries: DataFrame,
        gazetteer: Gazetteer,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start geocoding upserts against a snapshot of the normalised registry ``entries``."""
        points_df = deduplicate_address_points(
            entries, lambda point: point["lat"].isNotNull() & point["lon"].isNotNull()
        )
        address_lookup = LookupTable(points_df, ADDRESS_KEY)
        tier_lookups = {
            tier: LookupTable(df, ["lookup_key"])
            for tier, df in gazetteer.tiers.items()
        }
        addresses_df = updates.filter(is_upsert()).select(
            "update_id",
            "pid",
            house_number().alias("civic_number"),
            "street_name",
            "property_postal_code",
        )

        def geocode_batch(batch_df: DataFrame) -> DataFrame:
            tier_matches = {
                tier: tier_lookups[tier].rows_for(
                    batch_df.select(key.alias("lookup_key"))
                )
                for tier, key in gazetteer.keys(F.col("property_postal_code")).items()
            }
            geocoded_df = geocode(
                batch_df,
                address_lookup.rows_for(batch_df),
                Gazetteer(gazetteer.city, tier_matches),
            )
            return geocoded_df.select("update_id", "pid", "tier", "lat", "lon")

        return self.follow(addresses_df, geocode_batch, every)


class PriceJumpAlerts(AppendOnlyTable):
    """Upserts whose price differs from the published roll by over ``ALERT_ABOVE_PCT`` percent."""

    def start(
        self, updates: DataFrame, roll: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start detecting price jumps. Earlier corrections do not change the baseline price."""
        price = current_price()
        roll_price = F.col("roll_price")
        new_price = F.col("new_price")
        roll_lookup = LookupTable(
            roll.filter(price > 0).groupBy(*KEY).agg(F.max(price).alias("roll_price")),
            KEY,
        )
        upserts_df = updates.filter(is_upsert()).select(
            "update_id", *KEY, price.alias("new_price")
        )

        def detect_price_jumps(batch_df: DataFrame) -> DataFrame:
            # Use integer arithmetic so that a change exactly at the threshold never alerts.
            is_jump = F.abs(new_price - roll_price) * 100 > roll_price * ALERT_ABOVE_PCT
            alerts_df = join_lookup(
                batch_df, roll_lookup.rows_for(batch_df), KEY
            ).filter(is_jump)
            change_pct = percent_change(new_price, roll_price).alias("change_pct")
            return alerts_df.select(
                "update_id", *KEY, roll_price, new_price, change_pct
            )

        return self.follow(upserts_df.dropna(), detect_price_jumps, every)


class CorrectedForecasts(AppendOnlyTable):
    """An updated forecast for each anchor-year upsert that has a price history on the roll."""

    def start(
        self,
        updates: DataFrame,
        roll: DataFrame,
        model: PriceModel,
        every: str | None = None,
        settings: StudySettings = DEFAULTS,
    ) -> StreamingQuery:
        """Start a streaming query that scores every micro-batch with the same model."""
        label_col = label_column(settings)
        forecast_year = settings.forecast_year
        history_lookup = LookupTable(
            get_recent_prices(roll, settings.report_years[:-1]), ["pid"]
        )
        upserts_df = updates.filter(
            is_upsert() & (F.col("report_year") == settings.anchor_year)
        )
        inputs_df = upserts_df.select(
            "update_id",
            "pid",
            "year_built",
            postal_area().alias("fsa"),
            current_price().alias(label_col),
        )

        def score_batch(batch_df: DataFrame) -> DataFrame:
            features_df = join_lookup(
                batch_df, history_lookup.rows_for(batch_df), ["pid"]
            )
            # Spark does not coalesce small post-join partitions in a stateful streaming query.
            repartitioned_df = features_df.repartition(
                batch_df.count() // _ROWS_PER_SCORING_TASK + 1
            )
            scored_df = predict_year(
                model,
                sort_for_scoring(repartitioned_df, settings),
                forecast_year,
                settings,
            )
            new_price = F.col(label_col).alias("new_price")
            return scored_df.select(
                "update_id", "pid", new_price, predicted_column(forecast_year)
            )

        return self.follow(inputs_df.dropna(), score_batch, every)
