"""A Bloom filter of all buyers, used to screen ID lists before sending."""

from pyspark.sql import DataFrame, SparkSession

from firstcart.operators.bloom import (
    BITS_PER_ID,
    build_bloom_filter,
    probe_bloom_filter,
)
from firstcart.operators.customers import distinct_ids
from firstcart.plans.data import CampaignData
from firstcart.sources.tables import Source
from firstcart.storage.folders import materialized, create_scratch_folder

BLOOM_FILTER_SCHEMA = "first_word bigint, words array<bigint>"

_BITS_PER_FILE = 8 * 64 * 2**20


def write_buyer_bloom_filter(buyers: DataFrame, folder: str) -> None:
    """Write a Bloom filter of ``buyers`` to a new ``folder``, using under two bytes per buyer."""
    with materialized(distinct_ids(buyers), "buyers") as buyer_ids:
        buyer_count = buyer_ids.count()
        num_files = buyer_count * BITS_PER_ID // _BITS_PER_FILE + 1
        bloom_filter = build_bloom_filter(buyer_ids, buyer_count).repartition(
            num_files, "first_word"
        )
        # The words are random bits, so dictionary encoding would only increase the file size.
        bloom_filter.write.option("parquet.enable.dictionary", "false").parquet(
            str(folder)
        )


def screen(ids: DataFrame, folder: str) -> DataFrame:
    """Flag distinct ``ids`` with ``maybe_buyer``: no false negatives, under 1% false positives."""
    bloom_filter = ids.sparkSession.read.schema(BLOOM_FILTER_SCHEMA).parquet(
        str(folder)
    )
    return probe_bloom_filter(distinct_ids(ids), bloom_filter, "maybe_buyer")


def buyer_screen(spark: SparkSession, source: Source) -> DataFrame:
    """Write a new Bloom filter of buyers and screen the registry against it."""
    data = CampaignData(spark, source)
    folder = f"{create_scratch_folder(spark, 'screen')}/summary"
    write_buyer_bloom_filter(data.buyers, folder)
    return screen(data.registry, folder)
