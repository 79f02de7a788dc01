"""Group IDs into households: sets of IDs linked directly or transitively by shared cards.

Each card's holders are connected to a single hub node rather than pairwise, so the number of edges
grows linearly with the number of holders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from firstcart.functions.audiences import count_distinct_audiences
from firstcart.operators.customers import (
    filter_linked_cards,
    get_customer_cards,
    drop_null_ids,
)
from firstcart.operators.frames import union_by_name
from firstcart.operators.graph import connected_components, find_nearest_sources
from firstcart.operators.joins import lookup_join
from firstcart.operators.offers import get_validated_offers
from firstcart.operators.recipients import (
    get_due_signups,
    filter_enrolled_non_buyers,
    inner_join_offers,
)
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, ROUND_ONE
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize


def _cards(directory: DataFrame) -> DataFrame:
    """Return each linked card with its minimum ID as ``first_holder`` and an ``is_shared`` flag."""
    min_id = F.min("push_id")
    max_id = F.max("push_id")
    by_card = filter_linked_cards(directory).groupBy("card_number")
    return by_card.agg(
        min_id.alias("first_holder"), (min_id < max_id).alias("is_shared")
    )


def _get_shared_card_rows(directory: DataFrame, cards: DataFrame) -> DataFrame:
    return lookup_join(
        filter_linked_cards(directory), cards.filter("is_shared"), "card_number"
    )


def _get_distinct_card_holders(directory: DataFrame) -> DataFrame:
    """Return ID-card pairs for shared cards, deduplicating cards with the same set of holders."""
    card_holders = materialize(
        get_customer_cards(_get_shared_card_rows(directory, _cards(directory))),
        "shared-cards",
    )
    checksums = [bit_xor(xxhash64(lit(seed), "push_id")) for seed in range(2)]
    fingerprints = card_holders.groupBy("card_number").agg(
        array(F.min("push_id"), *checksums).alias("holders")
    )
    deduplicated_cards = fingerprints.groupBy("holders").agg(
        F.min("card_number").alias("card_number")
    )
    return lookup_join(card_holders, deduplicated_cards, "card_number", "left_semi")


def _assign_household_clusters(directory: DataFrame, cards: DataFrame) -> DataFrame:
    """Map each ``push_id`` that shares a card to a ``cluster_id``, its household's minimum ID."""
    edges = _get_shared_card_rows(directory, cards).select("push_id", "first_holder")
    members = materialize(
        connected_components(edges.toDF("node", "neighbor")), "households"
    )
    cluster_ids = members.groupBy("component").agg(F.min("node").alias("cluster_id"))
    return lookup_join(members, cluster_ids, "component").selectExpr(
        "node AS push_id", "cluster_id"
    )


def _fill_missing_cluster_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("cluster_id", coalesce("cluster_id", "push_id"))


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ID with its household and that household's ID, card and audience counts."""
    directory = Tables(spark, source).client_cards
    cards = materialize(_cards(directory), "cards")
    # Attribute each card to its first holder only, so household sums don't double-count cards.
    attributed_cards = cards.selectExpr("first_holder AS push_id", "card_number")
    card_counts = (
        union_by_name(drop_null_ids(directory).select("push_id"), attributed_cards)
        .groupBy("push_id")
        .agg(count("card_number").alias("cards"))
    )
    members = card_counts.join(
        _assign_household_clusters(directory, cards), "push_id", "left"
    )
    members = materialize(_fill_missing_cluster_ids(members), "members")
    households = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_ids"),
        F.sum("cards").alias("cluster_cards"),
        count_distinct_audiences().alias("cluster_audiences"),
    )
    return lookup_join(
        members.select("push_id", "cluster_id"), households, "cluster_id"
    )


def buyer_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrolled non-buyers linked to a buyer, with the hop count to the nearest one.

    These are likely duplicate accounts used to collect first-order offers.
    """
    data = CampaignData(spark, source)
    id_node = struct(lit(False).alias("is_card"), col("push_id").alias("number"))
    card_node = struct(lit(True).alias("is_card"), col("card_number").alias("number"))
    edges = (
        _get_distinct_card_holders(data.client_cards)
        .select(id_node, card_node)
        .toDF("node", "neighbor")
    )
    buyer_nodes = materialize(drop_null_ids(data.buyers), "buyers").select(
        id_node.alias("node")
    )
    nearest_buyers = find_nearest_sources(edges, buyer_nodes).filter("NOT node.is_card")
    # The graph is bipartite, so one hop between IDs spans two edges: ID to card and card to ID.
    linked_ids = nearest_buyers.selectExpr(
        "node.number AS push_id",
        "int(distance DIV 2) AS hops",
        "source.number AS nearest_buyer",
    )
    return data.only_enrolled(linked_ids)


def round_one_by_household(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Deduplicate first-round recipients by household, excluding households with an online buyer.

    The earliest sign-up gets the message; ``suppressed`` counts the others.
    """
    data = CampaignData(spark, source)
    rounds = [ROUND_ONE]
    directory = data.client_cards
    offers = get_validated_offers(data.offer_sheet, rounds)
    buyers = materialize(data.buyers, "buyers")
    due_signups = get_due_signups(directory, as_of, rounds)
    due_signups = inner_join_offers(
        filter_enrolled_non_buyers(
            due_signups, directory, buyers, data.registry, as_of
        ),
        offers,
    )

    clusters = _assign_household_clusters(directory, _cards(directory))
    due_signups = _fill_missing_cluster_ids(
        lookup_join(due_signups, clusters, "push_id", "left")
    )
    buyer_clusters = (
        clusters.join(buyers, "push_id", "left_semi").select("cluster_id").distinct()
    )
    earliest_signup = F.min(
        struct("createdate", "push_id", "audience", "step", "offer")
    )
    return (
        lookup_join(due_signups, buyer_clusters, "cluster_id", "left_anti")
        .groupBy("cluster_id")
        .agg(earliest_signup.alias("chosen"), (count("*") - 1).alias("suppressed"))
        .select("*", "chosen.*")
        .select(
            "cluster_id",
            "push_id",
            "createdate",
            "audience",
            "step",
            "offer",
            "suppressed",
        )
    )
