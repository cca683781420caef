"""Extract typed values from JSON parsed as VARIANT, which distinguishes 18, "18", null and an absent field."""

from cohortline.functions.cleaning import parse_decimal


def is_missing(value: str) -> str:
    """Check whether the field is absent or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_text(value: str) -> str:
    """Return the value of a JSON string, or null for any other type."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def as_number(value: str) -> str:
    """Return a JSON number as a double (infinite on overflow), or null for any other type."""
    return f"IF(left(schema_of_variant({value}), 6) IN ('BIGINT', 'DECIMA', 'DOUBLE'), double({value}), NULL)"


def as_lenient_number(value: str) -> str:
    """Like ``as_number``, but also accept strings containing only a decimal number."""
    return f"coalesce({as_number(value)}, {parse_decimal(as_text(value))})"
