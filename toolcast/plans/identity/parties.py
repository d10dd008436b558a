"""Identity resolution for party ids that represent the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.operators.graph import connected_components
from toolcast.operators.joins import lookup
from toolcast.sources.inputs import read_input
from toolcast.sources.scratch import materialise

_ACCOUNT = ("clientkey", "clientguid")


def cluster_parties(party_links: DataFrame) -> DataFrame:
    """Return each party's cluster size and `cluster_id`, the smallest party id reachable via shared accounts.

    Each account's parties are linked to its smallest party id (`anchor`), which gives the same
    connected components as linking all pairs.
    """
    links = (
        party_links.dropna(subset=["partyid"]).select(*_ACCOUNT, "partyid").distinct()
    )
    anchors = links.groupBy(*_ACCOUNT).agg(F.min("partyid").alias("anchor"))
    edges = materialise(
        lookup(links, anchors, _ACCOUNT).select("partyid", "anchor"), "anchors"
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "partyid"
    )

    parties = edges.groupBy("partyid").agg(
        F.count_if(F.col("anchor") == F.col("partyid")).alias("accounts")
    )
    members = parties.join(components, "partyid", "left").withColumn(
        "cluster_id", F.coalesce("root", "partyid")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_parties"),
        F.sum("accounts").alias("cluster_accounts"),
    )
    return lookup(members, cluster_sizes, ["cluster_id"]).select(
        "partyid", *cluster_sizes.columns
    )


def party_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge party ids that share an account, directly or transitively, into one customer identity."""
    return cluster_parties(read_input(spark, data_dir, "party_links"))
