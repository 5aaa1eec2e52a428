"""Tests for the range join between URLs and rules against a brute-force scan of all rules."""

import random

import pytest

from ledgerfold.llm.url_filter import apply_url_rules
from tests.support import assert_rows, make_df, settings

RULES_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_applies_across_partition_boundaries(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/", "/a", "/a/", "/a!", "/ab", "/a/🙂", "/a/\uffee"]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    pages = [generate_host_and_path() for _ in range(400)] + [("ab.a", "/a")] * 200
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((page_id, host, path, rule, verdict))
    urls = make_df(
        spark,
        "page int, url string",
        [(n, f"http://{host}{path}?q") for n, (host, path) in enumerate(pages)],
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        assert_rows(
            apply_url_rules(
                urls, make_df(spark, RULES_SCHEMA, rules), default="block"
            ).drop("url"),
            expected,
        )


def test_ignores_invalid_rules_and_preserves_other_columns(spark):
    rules = [("X.org", None, "block"), (None, "/", "block"), ("", "", "block")]
    rules += [("y.org", "/", "?"), ("org", "/#", "block")]
    pages = [
        (url, "mine", "old") for url in ("http://a.x.ORG", "http://y.org/#top", None)
    ]
    result_df = apply_url_rules(
        make_df(spark, "url string, key string, Rule string", pages),
        make_df(spark, RULES_SCHEMA, rules),
    )
    assert result_df.columns == ["url", "key", "host", "path", "rule", "verdict"]
    expected = [
        ("a.x.org", "", "x.org", "block"),
        ("y.org", "/", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert_rows(result_df.drop("url"), [("mine", *row) for row in expected])


def test_empty_rules_fall_back_to_default_verdict(spark):
    pages = make_df(spark, "url string", [("http://a.org/",)])
    rules = make_df(spark, RULES_SCHEMA, [])
    assert_rows(
        apply_url_rules(pages, rules).select("rule", "verdict"), [(None, "allow")]
    )
    with pytest.raises(ValueError, match="default"):
        apply_url_rules(pages, rules, default="maybe")
