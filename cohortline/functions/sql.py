"""Quote and escape identifiers and literals for use in SQL expression strings."""

import math
import re
from collections.abc import Iterable, Mapping

_PRINTABLE_ASCII = re.compile(r"[ -~]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int) -> str:
    """Format a value as a SQL literal. Strings with unsafe characters are hex-encoded to prevent SQL injection."""
    if isinstance(value, str):
        if _PRINTABLE_ASCII.fullmatch(value) and "'" not in value and "${" not in value:
            return f"r'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literals(values: Iterable[str | float | int]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def lookup(mapping: Mapping[str, float | int], key: str) -> str:
    """Look up ``key`` in a small map literal, returning null if it is absent."""
    return f"map_from_arrays(array({literals(mapping)}), array({literals(mapping.values())}))[{key}]"
