"""Property assessment and price analytics on Apache Spark."""

from lotledger.errors import InputError
from lotledger.settings import ForestSettings, StudySettings

__all__ = ["ForestSettings", "InputError", "StudySettings"]
