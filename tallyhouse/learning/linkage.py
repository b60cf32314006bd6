"""Probabilistic record linkage to detect duplicate sales and recover missing parcel IDs.

A trained model scores every pair of profiles that shares a composite blocking key. Parcel IDs are
resolved first. Records are then clustered into sales only within a parcel, so a record without an
ID can never link two different parcels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import loose_date
from tallyhouse.functions.numbers import money, whole_number
from tallyhouse.functions.text import canonical, digest
from tallyhouse.housing.addresses import parse_addresses
from tallyhouse.learning.comparisons import (
    find_property_candidates,
    find_sale_candidates,
    build_training_pairs,
)
from tallyhouse.learning.match_model import (
    PROPERTY_FIELDS,
    TRANSACTION_FIELDS,
    MatchModel,
)
from tallyhouse.operators.cleaning import normalize_nulls, nulls_last
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.sieve import split_by_bloom_filter, deduplicate_with_counts
from tallyhouse.operators.skew import repartition_if_small, lookup_join
from tallyhouse.sources.folders import materialize

_PROPERTY_COLUMNS = (*PROPERTY_FIELDS, "unit")
_PROFILE_COLUMNS = ("node", "property", *_PROPERTY_COLUMNS, *TRANSACTION_FIELDS)
_RECORD_COLUMNS = ("record_id", "uniqueid", "parcel", "copies")


def link_records(staging: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return one row per distinct record, with its resolved sale and parcel.

    ``sale_id`` is the ``record_id`` of the sale's first record by ``uniqueid``; the others are
    flagged ``is_duplicate``. ``match_probability`` is the score of the record's best candidate.
    ``resolved_parcelid`` is the original parcel ID, or a recovered one with ``parcel_probability``.
    Links and recovered IDs require a probability of at least ``threshold``. A record that matches
    two parcels equally well gets neither ID.
    """
    records = standardize_records(staging)
    profiles = build_sale_profiles(records)
    model = MatchModel.fit(build_training_pairs(profiles))
    sale_pairs = materialize(
        _score_pairs_symmetrically(model, find_sale_candidates(profiles))
    )
    properties = materialize(_build_property_profiles(profiles))
    property_pairs = _score_pairs_symmetrically(
        model, find_property_candidates(properties)
    )
    recovered = materialize(
        _recover_parcels(sale_pairs.union(property_pairs), threshold)
    )

    best_scores = sale_pairs.groupBy("own.node").agg(
        F.max("match_probability").alias("match_probability")
    )
    components = connected_components(
        _build_match_edges(sale_pairs, recovered, threshold)
    )
    matched = materialize(best_scores.join(components, "node", "left"))
    # Records with a parcel ID and no candidates are singleton sales and can skip the joins.
    paired, unpaired = split_by_bloom_filter(
        records.filter(F.isnotnull("parcel")), matched, "node"
    )
    unresolved = paired.union(records.filter(F.isnull("parcel"))).select(
        *_RECORD_COLUMNS, "node", "property"
    )
    resolved = lookup_join(
        lookup_join(materialize(unresolved), recovered, ["property"]), matched, ["node"]
    )
    # Records that share a profile form one sale only if the profile matches itself.
    is_linked = F.col("match_probability") >= threshold
    cluster_id = F.when(is_linked, F.coalesce("component", "node")).otherwise(
        F.col("record_id")
    )
    clustered = materialize(
        resolved.withColumn("group", cluster_id).drop("node", "property")
    )
    first_id = F.min(F.struct(nulls_last("uniqueid"), "record_id"))["record_id"]
    sales = clustered.groupBy("group").agg(
        first_id.alias("sale_id"), F.count("*").alias("sale_records")
    )
    singleton_cols = {"sale_id": F.col("record_id"), "sale_records": F.lit(1)}
    singletons = unpaired.select(*_RECORD_COLUMNS).withColumns(singleton_cols)
    linked = lookup_join(clustered, sales, ["group"]).unionByName(
        singletons, allowMissingColumns=True
    )
    return linked.select(
        "record_id",
        "uniqueid",
        F.col("parcel").alias("parcelid"),
        "copies",
        "sale_id",
        "sale_records",
        (F.col("sale_id") != F.col("record_id")).alias("is_duplicate"),
        "match_probability",
        F.coalesce("parcel", "recovered").alias("resolved_parcelid"),
        "parcel_probability",
    )


def standardize_records(staging: DataFrame) -> DataFrame:
    """Standardize fields and deduplicate records, counting occurrences in ``copies``."""
    fields = {
        "record_id": digest(*map(F.col, staging.columns)),
        "parcel": F.col("parcelid"),
        "street": F.nullif(F.concat_ws(" ", "house_number", "street"), F.lit("")),
        "assessment": whole_number(F.col("totalvalue")),
        "deed": F.col("legalreference"),
        "date": loose_date(F.col("saledate")),
        "price": money(F.col("saleprice")),
        "owner": F.nullif(canonical(F.col("ownername")), F.lit("")),
    }
    parsed = parse_addresses(
        normalize_nulls(repartition_if_small(staging)), "propertyaddress"
    )
    # Without a parcel ID or a street, equal values are not enough to identify a property.
    has_location = F.isnotnull("parcel") | F.isnotnull("street")
    node_id = digest(*map(F.col, (*_PROPERTY_COLUMNS, *TRANSACTION_FIELDS)))
    property_id = F.when(
        has_location, digest(*map(F.col, _PROPERTY_COLUMNS))
    ).otherwise(node_id)
    records = parsed.withColumns(fields).withColumns(
        {"node": node_id, "property": property_id}
    )
    materialized = materialize(
        records.select("record_id", "uniqueid", *_PROFILE_COLUMNS), "zstd"
    )
    return deduplicate_with_counts(materialized, "record_id", "copies")


def build_sale_profiles(records: DataFrame) -> DataFrame:
    """Deduplicate on the compared fields, flagging profiles with multiple records as ``shared``."""
    counted = deduplicate_with_counts(
        records.select(*_PROFILE_COLUMNS), "node", "records"
    )
    return counted.select(*_PROFILE_COLUMNS, (F.col("records") > 1).alias("shared"))


def _build_property_profiles(profiles: DataFrame) -> DataFrame:
    """Return distinct properties, covering at least every street with a missing parcel ID."""
    with_street = profiles.dropna(subset="street")
    candidates, _ = split_by_bloom_filter(
        with_street, with_street.filter(F.isnull("parcel")), "street"
    )
    properties = candidates.select(
        F.col("property").alias("node"), "property", *_PROPERTY_COLUMNS
    ).distinct()
    return properties.to(profiles.schema)


def _score_pairs_symmetrically(model: MatchModel, pairs: DataFrame) -> DataFrame:
    """Score pairs not flagged ``apart`` and emit each in both ``own``/``other`` directions."""
    fields = ("node", "property", "parcel", "unit", "city")
    sides = [
        F.struct(*[F.col(side)[name].alias(name) for name in fields])
        for side in ("a", "b")
    ]
    directions = [
        F.struct(own.alias("own"), other.alias("other"))
        for own, other in (sides, sides[::-1])
    ]
    scored = model.score(pairs.filter(~F.col("apart")))
    return scored.select(
        "match_probability", "property_probability", F.inline(F.array(*directions))
    )


def _recover_parcels(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the ``recovered`` parcel ID for each ``property`` missing one, where unambiguous.

    Prefers a duplicate's ID, then that of the most likely record of the same property. Failing
    both, propagates the ID from similar records with the same unit and city, if they agree on one.
    """
    probability = F.col("property_probability")
    own = F.col("own")
    other = F.col("other")
    matches = materialize(
        pairs.filter(own["parcel"].isNull() & (probability >= threshold))
    )
    priority = F.struct(F.col("match_probability") >= threshold, probability).alias(
        "merit"
    )
    candidates = matches.filter(other["parcel"].isNotNull()).groupBy(
        "own.property", priority
    )
    candidates = candidates.agg(
        _unique_value_or_null(other["parcel"]).alias("recovered")
    )
    direct = candidates.groupBy("property").agg(
        F.max_by("recovered", "merit").alias("recovered"),
        F.max("merit")["property_probability"].alias("parcel_probability"),
    )

    same_unit_and_city = own["unit"].eqNullSafe(other["unit"]) & own["city"].eqNullSafe(
        other["city"]
    )
    similar_pairs = matches.filter(other["parcel"].isNull() & same_unit_and_city)
    edges = similar_pairs.select("own.property", "other.property").toDF("a", "b")
    members = connected_components(edges).withColumnRenamed("node", "property")
    consensus = members.join(direct, "property").groupBy("component")
    consensus = consensus.agg(
        _unique_value_or_null(F.col("recovered")), F.min("parcel_probability")
    )
    propagated = lookup_join(
        members.join(direct, "property", "left_anti"), consensus, ["component"], "inner"
    )
    return direct.union(propagated.drop("component")).dropna(subset="recovered")


def _unique_value_or_null(value: Column) -> Column:
    return F.when(F.min(value) == F.max(value), F.min(value))


def _build_match_edges(
    sale_pairs: DataFrame, recovered: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between matching profiles whose resolved parcel IDs are equal or both null."""
    matches = sale_pairs.filter(F.col("match_probability") >= threshold)
    for side in ("own", "other"):
        ids = recovered.select("property", F.col("recovered").alias(f"{side}_id"))
        matches = lookup_join(
            matches.withColumn("property", F.col(side)["property"]), ids, ["property"]
        )
    own, other = (
        F.coalesce(f"{side}.parcel", f"{side}_id") for side in ("own", "other")
    )
    return (
        matches.filter(own.eqNullSafe(other))
        .select("own.node", "other.node")
        .toDF("a", "b")
    )
