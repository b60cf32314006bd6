"""Entity resolution for jointly sold parcels, duplicate sale records and owner name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import canonical, digest
from tallyhouse.housing.cleaning import parse_records_with_price
from tallyhouse.operators.cleaning import normalize_nulls
from tallyhouse.operators.components import assign_clusters, star_edges
from tallyhouse.operators.spelling import one_edit_links
from tallyhouse.sources.folders import Scratch, materialize

# Two records describe the same sale if they match on all columns of either rule.
MATCH_RULES = (("parcelid", "legalreference"), ("parcelid", "saledate", "price"))


def find_parcel_groups(staging: DataFrame) -> DataFrame:
    """Group parcels that are connected by shared deeds, directly or transitively."""
    links = normalize_nulls(staging.select("parcelid", "legalreference")).toDF(
        "node", "link"
    )
    parcels = links.select("node").dropna().distinct()
    return assign_clusters(parcels, star_edges(links)).toDF(
        "parcelid", "group_id", "group_size"
    )


def find_duplicate_clusters(staging: DataFrame) -> DataFrame:
    """Cluster the record IDs connected by :data:`MATCH_RULES`.

    This detects sales re-entered with a different address or a missing date, price or deed.
    """
    records = (
        parse_records_with_price(staging)
        .withColumnRenamed("uniqueid", "node")
        .dropna(subset="node")
    )
    match_keys = F.array(*[build_match_key(*rule) for rule in MATCH_RULES])
    links = records.select("node", F.explode(match_keys).alias("link"))
    clustered = assign_clusters(records.select("node").distinct(), star_edges(links))
    return clustered.toDF("uniqueid", "cluster_id", "cluster_size")


def find_owner_clusters(staging: DataFrame) -> DataFrame:
    """Resolve name and mailing address variants to one identity per owner.

    Two variants match if their names are one edit apart at the same address (a typo), or if they
    share a name and parcel (an address change). Each cluster is labeled by its smallest variant.
    """
    records = (
        normalize_nulls(staging.select("ownername", "owneraddress", "parcelid"))
        .dropna(subset=["ownername", "owneraddress"])
        .select(
            canonical(F.col("ownername")).alias("owner"),
            canonical(F.col("owneraddress")).alias("address"),
            "parcelid",
        )
    )
    keys = {
        "node": build_match_key("owner", "address"),
        "link": build_match_key("owner", "parcelid"),
    }
    with Scratch(staging.sparkSession) as scratch:
        records = scratch.keep(records.withColumns(keys).drop("parcelid"))
        variants = materialize(records.drop("link").distinct())
        address_change_links = records.select("node", "link")
        typo_links = one_edit_links(variants, "address", "owner", scratch)
        labeled = variants.withColumn("spelling", F.struct("owner", "address"))
        clustered = assign_clusters(
            labeled,
            star_edges(address_change_links.union(typo_links)),
            label="spelling",
        )
    return clustered.select(
        "owner",
        "address",
        F.col("cluster.owner").alias("cluster_owner"),
        F.col("cluster.address").alias("cluster_address"),
        "cluster_size",
    )


def build_match_key(*columns: str) -> Column:
    """Hash the columns into a match key. If any is null, the key is null and never matches."""
    values = [F.col(name) for name in columns]
    is_complete = F.least(*[value.isNotNull() for value in values], F.lit(True))
    return F.when(is_complete, digest(*values))
