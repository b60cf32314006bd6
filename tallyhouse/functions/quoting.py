"""Quoting and escaping for Spark SQL identifiers and string literals."""


def quote_identifier(name: str) -> str:
    """Quote an identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
