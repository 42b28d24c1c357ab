"""Audits of the assumptions that the panel makes about the roll."""

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.prices import current_price, is_studied_zoning
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.plans.prices.history import get_reported_prices
from lotledger.settings import DEFAULTS, StudySettings


def build_cleaning_funnel(
    roll: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Count rows per report year, in total and after each successive cleaning rule."""
    rules = {
        "n_zoned": is_studied_zoning(settings.excluded_zoning),
        "n_with_fsa": F.col("property_postal_code").isNotNull(),
        "n_priced": current_price().isNotNull(),
        "n_complete": F.col("pid").isNotNull() & F.col("year_built").isNotNull(),
    }
    cumulative_rules = zip(rules, accumulate(rules.values(), and_))
    pass_counts = (
        F.count_if(condition).alias(name) for name, condition in cumulative_rules
    )
    return roll.groupBy("report_year").agg(F.count("*").alias("n_rows"), *pass_counts)


def find_duplicate_keys(roll: DataFrame) -> DataFrame:
    """Find pids duplicated within a year. One version means exact duplicates, more a conflict.

    Duplicate keys are found first and rows are compared by SHA-256 digest, which avoids shuffling
    all of the roll's columns.
    """
    key = ["pid", "report_year"]
    keyed = roll.filter(F.col("pid").isNotNull() & F.col("report_year").isNotNull())
    dup_keys = with_size_stats(
        keyed.groupBy(*key).count().filter(F.col("count") > 1).select(*key)
    )
    digest = F.sha2(F.to_json(F.struct(*roll.columns)), 256)
    hashed = keyed.select(
        *key, "folio", current_price().alias("price"), digest.alias("digest")
    )
    versions = join_lookup(hashed, dup_keys, key).groupBy(*hashed.columns).count()
    return versions.groupBy(*key).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_distinct("folio").alias("n_folios"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def find_price_mismatches(roll: DataFrame) -> DataFrame:
    """Find stated previous-year prices that differ from the price recorded a year earlier."""
    stated_price = F.col("previous")
    recorded_price = F.col("current")
    return (
        get_reported_prices(roll)
        .filter(stated_price != recorded_price)
        .select(
            "pid",
            (F.col("year") + 1).alias("report_year"),
            stated_price.alias("stated_price"),
            recorded_price.alias("recorded_price"),
            (stated_price - recorded_price).alias("difference"),
        )
    )


def count_gap_patterns(
    roll: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Count pids by their yearly status pattern: kept (K), excluded by zoning (X) or absent (-)."""
    year = F.col("report_year")

    def encode_status(report_year: int) -> Column:
        is_kept = F.bool_or(
            F.when(year == report_year, is_studied_zoning(settings.excluded_zoning))
        )
        return F.when(is_kept, "K").when(~is_kept, "X").otherwise("-")

    patterns = (
        roll.filter(F.col("pid").isNotNull() & year.isin(*settings.report_years))
        .groupBy("pid")
        .agg(F.concat(*map(encode_status, settings.report_years)).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("n_pids"))
    )
    return patterns.withColumn(
        "share", F.col("n_pids") / patterns.agg(F.sum("n_pids")).scalar()
    )
