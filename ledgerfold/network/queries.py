"""Predefined queries over the shared-account and transfer graphs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.network.households import compute_household_exposure, assign_households
from ledgerfold.network.transfers import centrality, compute_hops_from_default
from ledgerfold.plans.calendar import AS_OF
from ledgerfold.sources.bank import Bank


def client_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into households connected through shared accounts."""
    return assign_households(Bank.in_folder(spark, data_dir))


def household_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans and 30-day cash flow per household, counting shared accounts once."""
    bank = Bank.in_folder(spark, data_dir)
    return compute_household_exposure(bank, assign_households(bank), AS_OF)


def transfer_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the internal transfer graph."""
    return centrality(Bank.in_folder(spark, data_dir))


def defaulted_loan_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance, in transfer hops, from the nearest account with a defaulted loan."""
    return compute_hops_from_default(Bank.in_folder(spark, data_dir))
