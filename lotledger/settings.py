"""Configuration for a price study."""

from dataclasses import dataclass
from typing import Literal

from lotledger.errors import InputError

# Zoning classes excluded from the study. "Historial Area" matches the spelling in the roll.
EXCLUDED_ZONING = ("Industrial", "Historial Area", "Other", "Limited Agriculture")
# Earlier construction years are placeholders, such as 0.
EARLIEST_YEAR_BUILT = 1800


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters of the random forest that forecasts prices.

    Attributes:
        trees: Number of trees.
        max_depth: Maximum depth of each tree.
        price_step: Relative spacing of split candidates for past prices, 2.5% by default. MLlib's
            own candidates are quantiles, which bin the most expensive 1% of properties together
            although they account for most of the variance. Halving the step doubles training time.
    """

    trees: int = 100
    max_depth: int = 8
    price_step: float = 0.025

    def __post_init__(self) -> None:
        if not 0 < self.price_step <= 1:
            raise InputError("price_step must be above 0 and at most 1")


@dataclass(frozen=True)
class StudySettings:
    """Years, filters and options shared by all stages of a study.

    Attributes:
        base_year: Inflation is measured from this year. Its prices come from the previous-year
            values on the following year's roll.
        anchor_year: The panel contains the properties on this year's roll.
        cpi_series: The price index column to adjust by; defaults to the first after the date.
        excluded_zoning: Zoning classes to exclude, by exact match.
        adjustment: ``index`` scales the base-year price by inflation; ``deflate`` expresses each
            year's own price in base-year dollars.
        min_group_rows: Minimum row count for a group to be reported.
        city: The city suffix of every street address in the gazetteer.
        country: Only gazetteer entries with this country code are used.
        distance_unit: ``degrees`` for Euclidean distance on raw coordinates, ``km`` for
            great-circle distance.
        sample_size: Number of points in the trend chart.
        seed: Random seed for the sample, the split and every model.
        forest: Hyperparameters of the forecast's random forest.
    """

    base_year: int = 2019
    anchor_year: int = 2023
    cpi_series: str | None = None
    excluded_zoning: tuple[str, ...] = EXCLUDED_ZONING
    adjustment: Literal["index", "deflate"] = "index"
    min_group_rows: int = 4
    city: str = "Port Averly"
    country: str = "ca"
    distance_unit: Literal["degrees", "km"] = "degrees"
    sample_size: int = 70_000
    seed: int = 50
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        if self.anchor_year <= self.base_year:
            raise InputError("anchor_year must come after base_year")
        if self.adjustment not in ("index", "deflate"):
            raise InputError(
                f"adjustment must be 'index' or 'deflate', not {self.adjustment!r}"
            )
        if self.distance_unit not in ("degrees", "km"):
            raise InputError(
                f"distance_unit must be 'degrees' or 'km', not {self.distance_unit!r}"
            )

    @property
    def years(self) -> range:
        """Every year that has a price in the panel, in ascending order."""
        return range(self.base_year, self.anchor_year + 1)

    @property
    def report_years(self) -> range:
        """The years for which the roll is read."""
        return self.years[1:]

    @property
    def forecast_year(self) -> int:
        """The first year after the panel."""
        return self.anchor_year + 1


DEFAULTS = StudySettings()
