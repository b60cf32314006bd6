"""String expressions. Comparisons with literals ignore case but not accents or whitespace."""

from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import quote_identifier, sql_text

_MAX_CASE_VARIANTS = 32


def isin_ignore_case_sql(column: str, values: Iterable[str]) -> str:
    """Build a case-insensitive SQL ``IN`` predicate that evaluates to null for null input.

    Short values are expanded to all their case variants. This is faster than lowercasing every row
    and allows predicate pushdown to the Parquet reader.
    """
    identifier = quote_identifier(column)
    lowered = [value.lower() for value in values]
    if not lowered:
        return f"{identifier} <> {identifier}"
    if (
        sum(2 ** len(value) for value in lowered) > _MAX_CASE_VARIANTS
        or not "".join(lowered).isascii()
    ):
        return f"lower({identifier}) IN ({', '.join(map(sql_text, lowered))})"
    variants = {
        "".join(chars)
        for value in lowered
        for chars in product(*zip(value, value.upper()))
    }
    return f"{identifier} IN ({', '.join(map(sql_text, sorted(variants)))})"


def isin_ignore_case(column: str, values: Iterable[str]) -> Column:
    """Check whether a column equals any of ``values``, ignoring case; null for null input."""
    return F.expr(isin_ignore_case_sql(column, values))


def contains(column: str, substring: str) -> Column:
    """Check whether a column contains ``substring``, ignoring case; null for null input."""
    return F.lower(column).contains(substring.lower())


def null_if_one_of(column: str, tokens: Iterable[str]) -> Column:
    """Replace values that match any of ``tokens`` with null, leaving the rest unchanged."""
    return F.expr(
        f"if({isin_ignore_case_sql(column, tokens)}, NULL, {quote_identifier(column)})"
    )


def recode_values(column: str, mapping: Mapping[str, str]) -> Column:
    """Replace values according to ``mapping``, leaving unmapped values unchanged."""
    replacements = [
        F.when(isin_ignore_case(column, [old]), new) for old, new in mapping.items()
    ]
    return F.coalesce(*replacements, column)


def extract_field(text: Column, position: int, separator: str = ",") -> Column:
    """Extract the delimited field at ``position``, where 1 is the first and -1 is the last.

    An out-of-range position returns the nearest field, so a string without the separator is
    returned whole for any position.
    """
    substring = F.substring_index(text, separator, position)
    if abs(position) == 1:
        return substring
    return F.substring_index(substring, separator, -1 if position > 0 else 1)


def canonical(text: Column) -> Column:
    """Normalize a string by trimming it, collapsing repeated spaces and uppercasing it."""
    return F.upper(F.regexp_replace(F.trim(text), " {2,}", " "))


def digest(*values: Column) -> Column:
    """Compute a 128-bit hash of a tuple of values, to avoid shuffling long strings."""
    strings = [value.cast("string") for value in values]
    # Length-prefix each value so that distinct tuples never share an encoding.
    prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in strings
    ]
    return F.md5(F.concat(*[F.coalesce(field, F.lit("-")) for field in prefixed]))
