"""Jobs and analyses, grouped by domain.

In each subpackage, ``queries`` runs them against a data directory of Parquet tables. The other
modules take and return DataFrames or paths.
"""
