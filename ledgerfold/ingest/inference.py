"""Infer the schemas of a delivery from all its values, without sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    min_by,
    posexplode,
    when,
    zeroifnull,
)

from ledgerfold.functions.fields import narrowest_type, split_fields


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each table's header fields, and count the values that only fit a string.

    A small share of string values suggests that dirty data, rather than the column's real type, decided the result.
    """
    exploded_fields = posexplode(split_fields("line")).alias("position", "text")
    is_header = col("line_no") == 1
    headers_df = (
        lines_df.filter(is_header)
        .groupBy("table_name")
        .agg(min_by("line", "line_id").alias("line"))
    )
    type_counts_df = (
        lines_df.filter(~is_header)
        .select("table_name", exploded_fields)
        .filter(col("text") != "")
        .withColumn("kind", narrowest_type(col("text")))
        .groupBy("table_name", "position")
        .agg(
            count("*").alias("values"),
            *(
                count_if(col("kind") == dtype).alias(dtype)
                for dtype in ("bigint", "double", "timestamp", "string")
            ),
        )
    )
    inferred_type = (
        when(col("timestamp") == col("values"), "timestamp")
        .when(isnull("values") | (col("string") + col("timestamp") > 0), "string")
        .when(col("double") > 0, "double")
        .when(col("bigint") > 0, "bigint")
        .otherwise("int")
    )
    columns_df = headers_df.select("table_name", exploded_fields).join(
        type_counts_df, ["table_name", "position"], "left"
    )
    return columns_df.select(
        "table_name",
        (col("position") + 1).alias("field_no"),
        col("text").alias("column_name"),
        inferred_type.alias("inferred_type"),
        zeroifnull("values").alias("value_count"),
        zeroifnull("string").alias("string_count"),
    )
