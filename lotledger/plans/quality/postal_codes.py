"""Standardise and impute postal codes so that fewer properties are dropped from area reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.addresses import is_postal_code, standard_postal_code
from lotledger.operators.skew import join_lookup, with_size_stats


def repair_postal_codes(roll: DataFrame) -> DataFrame:
    """Return each row's standardised ``postal_code`` and its ``origin``.

    Valid codes have origin ``kept`` or ``reformatted``. Missing or invalid codes are imputed with
    the most frequent valid code at the same address, the smallest on a tie (origin ``address``),
    or set to null if there is none (origin ``none``). Only rows that need imputation are joined.
    """
    id_columns = ["pid", "folio", "report_year"]
    address_key = ["to_civic_number", "street_name"]
    raw_code = F.col("property_postal_code")
    code = F.col("postal_code")
    standardised = roll.withColumn("postal_code", standard_postal_code(raw_code))
    valid = standardised.filter(is_postal_code(raw_code))
    invalid = standardised.filter(~is_postal_code(raw_code)).select(
        *id_columns, *address_key
    )

    most_frequent_codes = (
        valid.groupBy(*address_key, "postal_code")
        .count()
        .groupBy(*address_key)
        .agg(F.min_by(code, F.struct(-F.col("count"), code)).alias("postal_code"))
    )
    valid_origin = F.when(code == raw_code, "kept").otherwise("reformatted")
    imputed_origin = F.when(code.isNotNull(), "address").otherwise("none")
    imputed = join_lookup(
        with_size_stats(invalid), most_frequent_codes, address_key, "left"
    )
    return valid.select(*id_columns, code, valid_origin.alias("origin")).unionByName(
        imputed.select(*id_columns, code, imputed_origin.alias("origin"))
    )
