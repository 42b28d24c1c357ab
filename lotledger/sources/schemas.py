"""Schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()

# Field delimiter in the city's text exports of the assessment roll and the address registry.
EXPORT_SEPARATOR = ";"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 29 fields of the assessment roll, in export file order.
TAX_REPORT = _build_schema(
    pid=TEXT,
    legal_type=TEXT,
    folio=TEXT,
    land_coordinate=BIGINT,
    zoning_district=TEXT,
    zoning_classification=TEXT,
    lot=TEXT,
    plan=TEXT,
    block=TEXT,
    district_lot=TEXT,
    from_civic_number=INT,
    to_civic_number=INT,
    street_name=TEXT,
    property_postal_code=TEXT,
    narrative_legal_line1=TEXT,
    narrative_legal_line2=TEXT,
    narrative_legal_line3=TEXT,
    narrative_legal_line4=TEXT,
    narrative_legal_line5=TEXT,
    current_land_value=BIGINT,
    current_improvement_value=BIGINT,
    tax_assessment_year=INT,
    previous_land_value=BIGINT,
    previous_improvement_value=BIGINT,
    year_built=INT,
    big_improvement_year=INT,
    tax_levy=DecimalType(12, 2),
    neighbourhood_code=TEXT,
    report_year=INT,
)

TAX_EXPORT_LINES = _build_schema(file_name=TEXT, line_no=BIGINT, raw_line=TEXT)

TAX_UPDATES = _build_schema(
    update_id=BIGINT,
    issued_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    change_type=TEXT,
    pid=TEXT,
    report_year=INT,
    zoning_classification=TEXT,
    to_civic_number=INT,
    street_name=TEXT,
    property_postal_code=TEXT,
    current_land_value=BIGINT,
    current_improvement_value=BIGINT,
    year_built=INT,
    remark=TEXT,
)

ADDRESS_REGISTRY = _build_schema(civic_number=INT, std_street=TEXT, geo_point_2d=TEXT)
GAZETTEER = _build_schema(
    tier=TEXT, lookup_key=TEXT, country_code=TEXT, lat=DOUBLE, lon=DOUBLE
)
ADDRESS_SEARCHES = _build_schema(search_id=BIGINT, search_text=TEXT)
BUS_STOPS = _build_schema(stop_id=BIGINT, stop_name=TEXT, lat=DOUBLE, lon=DOUBLE)
TRANSIT_STATIONS = _build_schema(
    station_id=BIGINT, station_name=TEXT, route_name=TEXT, lat=DOUBLE, lon=DOUBLE
)
CPI_MONTHLY = _build_schema(
    obs_date=TEXT, total_cpi=TEXT, core_cpi=TEXT, shelter_cpi=TEXT
)
POSITIONS = _build_schema(lat=DOUBLE, lon=DOUBLE)

TABLES = {
    "tax_report": TAX_REPORT,
    "tax_export_lines": TAX_EXPORT_LINES,
    "tax_updates": TAX_UPDATES,
    "address_registry": ADDRESS_REGISTRY,
    "gazetteer": GAZETTEER,
    "address_searches": ADDRESS_SEARCHES,
    "bus_stops": BUS_STOPS,
    "transit_stations": TRANSIT_STATIONS,
    "cpi_monthly": CPI_MONTHLY,
}
