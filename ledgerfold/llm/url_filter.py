"""Apply URL allow and block rules using a sort-merge range join.

With its host labels reversed, each rule defines a key prefix interval, and any two such intervals are either nested
or disjoint. Each URL is probed under its host and parent domains. Rules and probes are range-partitioned and sorted
together by key, then a single sweep with a stack of open intervals matches each probe to its innermost rule.
Neither side is broadcast, so the rule list can be as large as the crawl.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

from ledgerfold.llm.tasks import (
    Columns,
    map_batches,
    shuffle_partitions,
    with_computed_columns,
)
from ledgerfold.operators.relational import union_all
from ledgerfold.operators.salting import salted_join
from ledgerfold.scratch import materialize

VERDICTS = ("allow", "block")
SAMPLES_PER_RANGE = 32

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the best matching ``rule``, and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or lacks ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path; a null path matches any path. The longest rule takes precedence, with ties going to
    ``block``. If no rule matches, ``rule`` is null and ``verdict`` is ``default``. Rules with a missing host or an
    unknown verdict are ignored. Duplicate pages are preserved, and each gets a verdict.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(""))
    parsed_df = pages.select(
        struct("*").alias("page"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    intervals = _build_rule_intervals(rules)
    probes = _build_probe_keys(
        materialize(parsed_df.select("host", "path").distinct()), intervals
    )
    precedence = struct(length("rule"), "verdict", "rule")
    best_matches = (
        _range_join(probes, intervals)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )

    result_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    passthrough_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in result_cols
    }
    joined_df = salted_join(parsed_df, best_matches, ["host", "path"])
    return joined_df.select(
        *(expr.alias(name) for name, expr in (passthrough_cols | result_cols).items())
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_labels() -> Column:
    return reverse(split("host", r"\."))


def _key(labels: Column) -> Column:
    """Build the join key. No host contains ``?``, so this delimiter stops ``example`` from matching ``example2``."""
    return concat(array_join(labels, "."), lit("?"), "path")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule_name = concat("host", "path")
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(*VERDICTS) & ~rule_name.rlike("[?#]")
    )
    deduped_rules = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    labels = _reversed_labels()
    return deduped_rules.select(
        _key(labels).alias("key"),
        size(labels).alias("depth"),
        rule_name.alias("rule"),
        "verdict",
    )


def _build_probe_keys(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build a probe key for each host suffix that has the same number of labels as some rule.

    The full host is appended to avoid skew: otherwise all home pages under a top-level domain would share one key
    and could not be split across partitions.
    """
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    labels = _reversed_labels()
    domains = urls.withColumn("depth", explode(lit(depths).cast("array<int>")))
    key = concat(_key(F.slice(labels, 1, col("depth"))), lit("#"), "host")
    return domains.filter(col("depth") <= size(labels)).select(
        key.alias("key"), "host", "path"
    )


def _range_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to its innermost enclosing interval. Sampled partition boundaries affect only load balance."""
    num_partitions = shuffle_partitions(probes.sparkSession)
    sample_df = (
        probes.select("key")
        .orderBy(xxhash64("key"))
        .limit(num_partitions * SAMPLES_PER_RANGE)
    )
    keys = sorted(row.key for row in sample_df.collect())
    cuts = (
        [keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)]
        if keys
        else []
    )

    combined_df = union_all(probes, intervals.drop("depth"))
    assigned_df = with_computed_columns(
        combined_df,
        "ranges array<int>",
        partial(_assign_range_partitions, cuts),
        col("key"),
    )
    replicated_df = assigned_df.withColumn("range", explode("ranges")).drop("ranges")
    sorted_df = replicated_df.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("key")
    return map_batches(
        sorted_df,
        "host string, path string, rule string, verdict string",
        _match_innermost_intervals,
    )


def _assign_range_partitions(cuts: list[str], keys: pa.Array) -> Columns:
    """Assign each key to its range partition and to any later partitions that start within its prefix interval."""

    def get_partition_ids(key: str) -> range:
        first = last = bisect_right(cuts, key)
        while last < len(cuts) and cuts[last].startswith(key):
            last += 1
        return range(first, last + 1)

    return {"ranges": [list(get_partition_ids(key)) for key in keys.to_pylist()]}


def _match_innermost_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rule_stack: list[tuple[str, str, str]] = []
    for batch in batches:
        matched_indices, rules, verdicts = [], [], []
        rows = zip(*(batch[name].to_pylist() for name in ("key", "rule", "verdict")))
        for row_index, (key, rule, verdict) in enumerate(rows):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is not None:
                rule_stack.append((key, rule, verdict))
            elif rule_stack:
                matched_indices.append(row_index)
                rules.append(rule_stack[-1][1])
                verdicts.append(rule_stack[-1][2])
        matched = batch.take(pa.array(matched_indices, pa.int64()))
        yield {
            "host": matched["host"],
            "path": matched["path"],
            "rule": rules,
            "verdict": verdicts,
        }
