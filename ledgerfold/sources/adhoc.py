"""Ad hoc SQL queries against the source tables, for validating a load."""

import logging
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.session import read_settings

log = logging.getLogger(__name__)


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame] | None = None,
    settings_file: str | Path | None = None,
) -> DataFrame:
    """Run a SQL statement, log its columns and the settings, and return the result unchanged.

    The statement can query the catalog as well as ``tables``, which are registered as temporary views by name.
    The ``parameters`` setting supplies values for named parameter markers such as ``:first_day``.
    """
    settings = read_settings(settings_file)
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement, args=settings.get("parameters"))
    log.info(
        "The statement returns %d columns %s; settings: %s",
        len(result.columns),
        result.columns,
        settings,
    )
    return result
