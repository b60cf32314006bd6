"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons.

Two distinct strings are one edit apart if and only if they match on both sides of a gap that is
one code point wide in the longer string and zero or one in the other. Each string therefore emits
a match key per possible gap. A blocking step avoids most of that work: keys are generated within a
block only if another string has the same prefix and suffix around that block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    repartition_if_small,
    lookup_join,
    materialize_if_large,
)
from tallyhouse.sources.folders import Scratch

_MIN_BLOCK = 10


def one_edit_links(
    df: DataFrame, group_col: str, text_col: str, scratch: Scratch
) -> DataFrame:
    """Return (``node``, ``link``) rows, given one input ``node`` per distinct group and text.

    Two nodes share a link if and only if they are in the same group and their strings differ by
    the insertion, deletion or substitution of one code point.
    """
    blocks = scratch.keep(
        _blocks(repartition_if_small(df), F.col(group_col), F.col(text_col))
    )
    shared_keys = (
        blocks.groupBy("outside").count().filter(F.col("count") > 1).select("outside")
    )
    candidates = lookup_join(
        blocks, materialize_if_large(shared_keys), ["outside"], "left_semi"
    )

    block_text = F.col("inside")
    gap = F.col("gap")
    width = F.col("width")
    gaps = candidates.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(block_text) - width))
    )
    link = _key(
        F.col("outside"),
        gap,
        F.left(block_text, gap),
        F.substr(block_text, gap + width + 1),
    )
    return scratch.keep(gaps.select("node", link.alias("link")))


def _blocks(df: DataFrame, group: Column, text: Column) -> DataFrame:
    """Return each block's text (``inside``) and blocking key (``outside``) per string and gap width.

    Block boundaries are based on the longer string of a pair. The block size is the square root of
    its length (at least ``_MIN_BLOCK``), balancing the block count against the work per block.
    """
    width, start = F.col("width"), F.col("start")
    longer_len = F.length(text) + 1 - width
    block_size = F.greatest(F.sqrt(longer_len).cast("int"), F.lit(_MIN_BLOCK))
    suffix_len = F.greatest(longer_len - start - block_size, F.lit(0))
    blocking_key = _key(
        F.md5(group), longer_len, start, F.left(text, start), F.right(text, suffix_len)
    )
    block_text = F.substr(text, start + 1, F.length(text) - start - suffix_len)
    return (
        df.withColumn("width", F.explode(F.lit([0, 1])))
        .filter(longer_len > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), longer_len - 1, block_size))
        )
        .select(
            "node", width, blocking_key.alias("outside"), block_text.alias("inside")
        )
    )


def _key(*parts: Column) -> Column:
    return F.md5(F.concat_ws(":", *parts))
