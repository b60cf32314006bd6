"""Candidate pair generation (blocking) and field comparison for sale record linkage.

Records with identical values in the compared fields are deduplicated into one profile, identified
by ``node``, so a frequently sold parcel has only a few property profiles. A profile that covers
multiple records is flagged ``shared`` and is also compared with itself.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.match_model import CLOSE, DIFFERENT, EQUAL, FIELDS, MISSING
from tallyhouse.operators.sieve import split_by_bloom_filter
from tallyhouse.operators.skew import (
    find_hot_keys,
    hot_keys_from_loads,
    join_many_to_many,
    lookup_join,
)
from tallyhouse.sources.folders import materialize

_TERMS = ("date", "price", "owner")

# Maps each blocking key's fields to a filter for the probe side of the join (None: all profiles).
_BlockingKeys = Mapping[Sequence[str], Column | None]


def build_training_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each profile with one representative of its parcel, street, deed and owner blocks.

    This covers duplicates, resales, joint deeds and non-matches in at most five pairs per profile.
    """
    # Nearly every profile is shuffled here, so truncate the node ID to its first 60 bits.
    short_id = F.conv(F.substring("node", 1, 15), 16, 10).cast("long")
    profiles = profiles.select(short_id.alias("node"), "shared", "unit", *FIELDS)
    blocking_keys = dict.fromkeys(
        (name,) for name in ("parcel", "street", "deed", "owner")
    )
    members = _explode_blocking_keys(profiles, blocking_keys).select(
        "key", "node", "shared"
    )
    blocks = members.groupBy("key").agg(
        F.min("node").alias("partner"), F.count("*").alias("load")
    )
    blocks = materialize(blocks.filter(F.col("load") > 1))
    hot_keys = hot_keys_from_loads(blocks.withColumn("key", F.xxhash64("key")), ["key"])
    candidates, _ = split_by_bloom_filter(members.drop("shared"), blocks, "key")
    pairs = lookup_join(
        candidates, blocks.drop("load"), ["key"], "inner", hot_keys
    ).drop("key")
    self_pairs = members.filter("shared").select("node", F.col("node").alias("partner"))
    cross_pairs = pairs.filter(F.col("node") != F.col("partner"))
    return _join_and_compare_profiles(cross_pairs.unionByName(self_pairs), profiles)


def find_sale_candidates(profiles: DataFrame) -> DataFrame:
    """Return all pairs that share both a property key and a transaction key.

    The property key is the parcel ID or, if either side lacks one, the street or the assessment.
    The transaction key is the deed, or date, price and owner together. If either side lacks a
    parcel or deed ID, two of those three are enough. Pairs flagged ``apart`` are excluded.
    """
    no_parcel = F.isnull("parcel")
    no_deed = F.isnull("deed")
    transaction_keys = dict.fromkeys([("deed",), _TERMS])
    transaction_keys |= dict.fromkeys(combinations(_TERMS, 2), no_deed)
    blocking_keys = {
        ("parcel", *fields): is_probe for fields, is_probe in transaction_keys.items()
    }
    for fallback_field in ("street", "assessment"):
        blocking_keys |= {
            (fallback_field, *fields): no_parcel for fields in transaction_keys
        }
    return _join_on_blocking_keys(profiles, blocking_keys)


def find_property_candidates(profiles: DataFrame) -> DataFrame:
    """Return same-street-address pairs where either side lacks a parcel ID, unless ``apart``."""
    return _join_on_blocking_keys(profiles, {("street",): F.isnull("parcel")})


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Add the agreement level of each field for the profiles in structs ``a`` and ``b``.

    Conflicting non-null parcel IDs or units indicate different properties regardless of the other
    fields. Such pairs are flagged ``apart``.
    """
    levels = {
        name: _agreement_level(name, F.col("a")[name], F.col("b")[name])
        for name in FIELDS
    }
    return pairs.withColumns(
        levels | {"apart": _are_different_properties(F.col("a"), F.col("b"))}
    )


def _are_different_properties(left: Column, right: Column) -> Column:
    conflicts = [left[name] != right[name] for name in ("parcel", "unit")]
    return F.coalesce(conflicts[0] | conflicts[1], F.lit(False))


def _explode_blocking_keys(
    profiles: DataFrame, blocking_keys: _BlockingKeys
) -> DataFrame:
    """Emit one row per profile and fully non-null blocking ``key``; ``seeks`` flags probe rows."""
    entries = [
        F.when(
            reduce(and_, map(F.isnotnull, fields)),
            F.struct(
                F.xxhash64(F.lit(key_index), *fields).alias("key"),
                (F.lit(True) if is_probe is None else is_probe).alias("seeks"),
                F.lit(is_probe is None).alias("all_seek"),
            ),
        )
        for key_index, (fields, is_probe) in enumerate(blocking_keys.items())
    ]
    return profiles.select("*", F.inline(F.array(*entries))).dropna(subset="key")


def _join_on_blocking_keys(
    profiles: DataFrame, blocking_keys: _BlockingKeys
) -> DataFrame:
    """Self-join profiles, shuffling only blocks that have a probe row and can produce a pair."""
    members = _explode_blocking_keys(profiles, blocking_keys)
    may_pair = (F.count("*") > 1) | F.bool_or(F.col("shared") | ~F.col("all_seek"))
    probe_keys = members.filter("seeks").groupBy("key").agg(may_pair.alias("may_pair"))
    parcel_unit = F.struct("parcel", "unit").alias("a")
    members = members.select("key", "node", parcel_unit, "shared", "seeks")
    members = materialize(
        split_by_bloom_filter(members, probe_keys.filter("may_pair"), "key")[0]
    )
    probes = (
        members.filter("seeks").select("key", "node", "a").toDF("key", "partner", "b")
    )
    is_pair = (F.col("node") != F.col("partner")) | F.col("shared")
    pairs = join_many_to_many(probes, members.drop("seeks"), ["key"])
    return _join_and_compare_profiles(
        pairs.filter(is_pair & ~_are_different_properties(F.col("a"), F.col("b"))),
        profiles,
    )


def _join_and_compare_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    ids = F.least("node", "partner").alias("a_node"), F.greatest(
        "node", "partner"
    ).alias("b_node")
    joined = pairs = materialize(pairs.select(*ids).distinct())
    for side in ("a", "b"):
        join_key = f"{side}_node"
        filtered, _ = split_by_bloom_filter(
            profiles, pairs.select(F.col(join_key).alias("node")), "node"
        )
        lookup = filtered.select(
            F.col("node").alias(join_key), F.struct("*").alias(side)
        )
        joined = lookup_join(
            joined, lookup, [join_key], "inner", find_hot_keys(pairs, [join_key])
        )
    return compare_pairs(joined.select("a", "b"))


def _agreement_level(field: str, left: Column, right: Column) -> Column:
    if field in ("street", "owner"):
        is_close = F.levenshtein(left, right, 2) >= 0
    elif field == "date":
        is_close = F.abs(F.datediff(left, right)) <= 3
    elif field == "price":
        is_close = F.greatest(left, right) == 10 * F.least(left, right)
    else:
        is_close = F.lit(False)
    return (
        F.when(left.isNull() | right.isNull(), MISSING)
        .when(left == right, EQUAL)
        .when(is_close, CLOSE)
        .otherwise(DIFFERENT)
    )
