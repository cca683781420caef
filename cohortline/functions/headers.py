"""Normalise and match headers stored as column values, since headers vary between uploaded files."""

from cohortline.functions.sql import literal

_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def trim_header(header: str) -> str:
    """Strip leading and trailing whitespace from a header."""
    pattern = rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return f"regexp_replace({header}, {literal(pattern)}, '')"


def lowered(header: str) -> str:
    """Trim and lowercase a header for alias matching."""
    return f"lower({trim_header(header)})"


def snake_each(header: str) -> str:
    """Trim and lowercase a header, replacing each space with an underscore."""
    return f"replace({lowered(header)}, ' ', '_')"


def snake_runs(header: str) -> str:
    """Trim and lowercase a header, collapsing consecutive whitespace into one underscore."""
    return f"regexp_replace({lowered(header)}, {literal(_WHITE_SPACE + '+')}, '_')"


def find_alias_position(names: str, aliases: str) -> str:
    """Return the 1-based position of the first exact match in the ``names`` array, or null if there is none.

    Entries of the ``aliases`` array are tried in order.
    """
    return _first_match_position(aliases, f"array_position({names}, _alias)")


def find_substring_position(names: str, aliases: str) -> str:
    """Like ``find_alias_position``, but match names that contain the alias."""
    return _first_match_position(
        aliases,
        f"array_position(transform({names}, _name -> contains(_name, _alias)), true)",
    )


def _first_match_position(aliases: str, position_expr: str) -> str:
    return f"int(get(array_remove(transform({aliases}, _alias -> {position_expr}), 0L), 0))"
