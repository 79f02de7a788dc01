"""Stages that read, extend, write and filter by the registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstcart.operators.customers import (
    filter_by_enrollment_date,
    distinct_ids,
    get_distinct_signups,
)
from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.joins import semi_join
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF
from firstcart.sources.registry import Registry
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import create_scratch_folder


def scan_registry(spark: SparkSession, source: Source) -> DataFrame:
    """Read the registry IDs from manually maintained CSV files, including duplicates."""
    folder = f"{create_scratch_folder(spark, 'stage')}/registry"
    return (
        Registry.starting_from(Tables(spark, source).registry, folder).read().dropna()
    )


def union_registry(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Union the registry with the ID of each non-buyer sign-up from yesterday."""
    data = CampaignData(spark, source)
    new_signup_ids = get_distinct_signups(
        filter_by_enrollment_date(data.client_cards, as_of)
    ).select("push_id")
    return data.registry.unionByName(BuyerExclusion(data.buyers).apply(new_signup_ids))


def dedup_registry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct enrolled IDs."""
    return distinct_ids(Tables(spark, source).registry)


def sink_registry(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Write the output of ``union_registry`` to a new registry and read it back."""
    registry = Registry(spark, create_scratch_folder(spark, "stage"))
    registry.enroll(union_registry(spark, source, as_of))
    return registry.read()


def semi_join_registry(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the directory to enrolled IDs, preserving its duplicate rows."""
    tables = Tables(spark, source)
    directory = tables.client_cards.select("push_id", "card_number", "createdate")
    return semi_join(directory, tables.registry, "push_id")
