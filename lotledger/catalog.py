"""Registry of all queries by name. Each query takes a session and a data directory.

Queries that depend on years, the city or the model also take ``settings``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotledger.plans.forecast import queries as forecast
from lotledger.plans.geo import queries as geo
from lotledger.plans.prices import queries as prices
from lotledger.plans.quality import queries as quality
from lotledger.plans.roll import queries as roll
from lotledger.plans.study import queries as study
from lotledger.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (roll, quality, prices, geo, forecast, study, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
