"""Tests for declaring user-defined feature views in TOML and using them through the registry."""

from datetime import date

import pytest

from ledgerfold.cli import main
from ledgerfold.sources.catalog import create_scratch_database
from ledgerfold.store.declarations import read_declarations
from ledgerfold.store.feature_store import FeatureStore
from tests.support import assert_rows, make_df, instant

DECLARATIONS = """
[entities.account]
key = "account_id"

[sources.limits]
path = "limits"
day_columns = ["day"]

[views.credit]
entity = "account"
source = "limits"
event_time = "day"
tie_breaker = "change_id"
ttl_days = 30
features = { ceiling = "float" }

[services.lending]
views = ["credit"]
"""
LIMITS = [
    (1, 7, "250101", 900.0),
    (2, 7, "250101", 500.0),
    (3, 7, "250229", 1.0),
    (4, 8, "250120", None),
]


@pytest.fixture
def file(spark, tmp_path):
    schema = "change_id bigint, account_id bigint, day string, ceiling double"
    make_df(spark, schema, LIMITS).write.parquet(str(tmp_path / "limits"))
    (tmp_path / "views.toml").write_text(DECLARATIONS)
    return tmp_path / "views.toml"


@pytest.fixture
def database(spark):
    return create_scratch_database(spark).name


def test_consumers_use_latest_declarations_applied_to_their_registry(
    spark, file, database, tmp_path, capsys
):
    def run_cli(*args) -> int:
        return main([*map(str, args), "--database", database], spark)

    def get_ceilings(name: str = "lending", **options) -> list:
        requests_df = make_df(
            spark,
            "account_id bigint, event_timestamp timestamp",
            [(7, instant("2025-01-10"))],
        )
        features_df = FeatureStore(
            spark, database, name, **options
        ).historical_features(requests_df, full_names=True)
        return [row["credit__ceiling"] for row in features_df.collect()]

    assert run_cli("publish", "--name", "lending", "--end", "2025-12-31") == 2
    assert run_cli("apply", "--file", file) == run_cli("views") == 0
    assert "service lending: credit" in capsys.readouterr().out
    assert get_ceilings() == get_ceilings("credit") == [500]

    file.write_text(DECLARATIONS.replace("ttl_days = 30", "ttl_days = 1"))
    assert run_cli("apply", "--file", file, "--private", tmp_path / "mine") == 0
    assert (get_ceilings(), get_ceilings(private=tmp_path / "mine")) == ([500], [None])
    assert run_cli("apply", "--file", file) == 0
    assert get_ceilings() == [None]

    assert run_cli("publish", "--name", "lending", "--end", "2025-12-31") == 0
    FeatureStore(spark, database, "lending", private=tmp_path / "mine").publish(
        None, date(2020, 1, 1)
    )
    assert_rows(
        spark.sql(f"SELECT account_id, ceiling FROM {database}.credit_serving"),
        [(7, 500), (8, None)],
    )


def test_rejects_source_change_incompatible_with_registered_view(spark, file, database):
    store = FeatureStore(spark, database, "lending")
    store.apply(read_declarations(file))
    original_source = store.registry.source("limits")
    file.write_text('[sources.limits]\npath = "limits"')
    with pytest.raises(ValueError, match="day is string"):
        store.apply(read_declarations(file))
    assert store.registry.source("limits") == original_source


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('entity = "account"', 'entity = "acount"', "'acount' without declaring"),
        ('["credit"]', '["debit"]', "'debit' without declaring"),
        ("ttl_days", "ttl_weeks", "missing or unknown setting"),
        ("[services.", "[service.", "unknown section service"),
    ],
)
def test_invalid_declaration_raises_descriptive_error(
    tmp_path, right, wrong, complaint
):
    (tmp_path / "views.toml").write_text(DECLARATIONS.replace(right, wrong))
    with pytest.raises(ValueError, match=complaint):
        read_declarations(tmp_path / "views.toml")
