"""Quoting of identifiers and string literals for Spark SQL."""


def identifier(*parts: str) -> str:
    """Escape and backtick-quote each part, then join the parts into a qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
