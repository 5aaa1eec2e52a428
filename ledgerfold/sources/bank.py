"""Typed access to the bank's source tables, independent of where they are stored."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from ledgerfold.days import DateRange, every_day
from ledgerfold.functions.dates import (
    as_day,
    as_instant,
    parse_date_unchecked,
    is_valid_date,
)
from ledgerfold.sources.catalog import Database
from ledgerfold.sources.layouts import (
    TABLE_SCHEMAS,
    LINES_SCHEMA,
    REQUESTS_SCHEMA,
    get_extract_schema,
)

# Descriptive name that replaces each table's generic "date" column name.
DATE_COLUMN_NAMES = {
    "account": "opened_date",
    "loan": "start_date",
    "trans": "trans_date",
}
# Date range that a yyMMdd string can represent.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)
MAX_LISTED_DAYS = 400


class Bank:
    """Lazy access to the source tables; each is loaded on first use.

    ``raw(table)`` returns a table as stored, and the properties return it cast to its declared schema.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.raw = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Bank":
        """Create a Bank from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "Bank":
        """Create a Bank from the catalog tables written by file ingestion."""
        return cls(Database(spark, database).table)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Bank":
        """Create a Bank from Parquet extracts named ``bank_<table>.parquet``."""
        return cls(
            lambda table: spark.read.schema(get_extract_schema(table)).parquet(
                extract_path(folder, table)
            )
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per account, with its ``opened_date``."""
        return cast_to_schema(self.raw("account"), "account")

    @cached_property
    def cards(self) -> DataFrame:
        """One row per card, which belongs to a disposition."""
        return cast_to_schema(self.raw("card"), "card")

    @cached_property
    def clients(self) -> DataFrame:
        """One row per client."""
        return cast_to_schema(self.raw("client"), "client")

    @cached_property
    def dispositions(self) -> DataFrame:
        """One row per client-account relationship, as either owner or disponent (authorized user)."""
        return cast_to_schema(self.raw("disp"), "disp")

    @cached_property
    def districts(self) -> DataFrame:
        """One row per district."""
        return cast_to_schema(self.raw("district"), "district")

    @cached_property
    def loans(self) -> DataFrame:
        """One row per loan, with its ``start_date``."""
        return cast_to_schema(self.raw("loan"), "loan")

    @cached_property
    def orders(self) -> DataFrame:
        """Monthly standing orders, including duplicates."""
        return cast_to_schema(self.raw("order"), "order")

    @cached_property
    def transactions(self) -> DataFrame:
        """All transactions with their ``trans_date``, including duplicates and rows with a null account or date."""
        return cast_to_schema(self.raw("trans"), "trans")

    def ledger(self, *date_ranges: DateRange) -> DataFrame:
        """Return transactions with an account and a valid date, optionally filtered to ``date_ranges``."""
        return ledger(self.raw("trans"), *date_ranges)


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast the columns present in ``df`` to the table's declared types. Accepts raw or already typed input."""
    conversions = {}
    for name, actual_type in df.dtypes:
        declared_type = TABLE_SCHEMAS[table].get(name.lower(), actual_type)
        if declared_type != actual_type:
            converter = {"date": as_day, "timestamp": as_instant}.get(declared_type)
            conversions[name] = (
                converter(df, name) if converter else col(name).try_cast(declared_type)
            )
    df = df.withColumns(conversions)
    return (
        df.withColumnRenamed("date", DATE_COLUMN_NAMES[table])
        if table in DATE_COLUMN_NAMES
        else df
    )


def ledger(transactions: DataFrame, *date_ranges: DateRange) -> DataFrame:
    """Return typed transactions with an account and a valid date, optionally filtered to ``date_ranges``.

    The date filter uses the raw column to allow predicate pushdown, so only matching rows are parsed.
    """
    if dict(transactions.dtypes)["date"] == "string":
        trans_date = parse_date_unchecked(col("date"))
        date_filter = (
            _date_string_predicate(date_ranges)
            if date_ranges
            else is_valid_date(col("date"))
        )
    else:
        trans_date = as_day(transactions, "date")
        date_filter = (
            reduce(or_, (trans_date.between(*bounds) for bounds in date_ranges))
            if date_ranges
            else trans_date.isNotNull()
        )
    return cast_to_schema(
        transactions.filter(isnotnull("account_id") & date_filter).withColumn(
            "date", trans_date
        ),
        "trans",
    )


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``trans_id`` and the given columns, dropping duplicates caused by at-least-once delivery.

    Duplicates match in every column, so deduplicating after the projection is exact and minimizes the shuffle.
    """
    return transactions.select("trans_id", *columns).distinct()


def _date_string_predicate(date_ranges: Sequence[DateRange]) -> Column:
    """Build a predicate that matches yyMMdd date strings within any of the date ranges.

    Malformed values such as '?' widen the min/max statistics of every Parquet row group, so a range filter can't
    skip any. An IN list can, because it is checked against each row group's dictionary.
    """
    date_ranges = [
        (max(start, FIRST_DAY), min(end, LAST_DAY)) for start, end in date_ranges
    ]
    date_ranges = [(start, end) for start, end in date_ranges if start <= end]
    if not date_ranges:
        return lit(False)
    if sum((end - start).days + 1 for start, end in date_ranges) <= MAX_LISTED_DAYS:
        date_literals = ", ".join(
            f"'{day:%y%m%d}'" for bounds in date_ranges for day in every_day(*bounds)
        )
        return expr(f"date IN ({date_literals})")
    raw_date = col("date")
    return reduce(
        or_,
        (
            raw_date.between(f"{start:%y%m%d}", f"{end:%y%m%d}")
            for start, end in date_ranges
        ),
    ) & is_valid_date(raw_date)


def extract_path(folder: str, table: str) -> str:
    """Return the path to a source table's Parquet extract."""
    return f"{folder}/bank_{table}.parquet"


def requests_path(folder: str) -> str:
    """Return the path to the feature requests extract."""
    return f"{folder}/feature_requests.parquet"


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature requests: the entity keys and timestamps to retrieve features for."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(requests_path(folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archived delivery of delimited files, stored as one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/export_lines.parquet")
