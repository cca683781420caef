"""Parse manually entered text and device measurements into numbers and booleans. Malformed input never raises."""

from cohortline.functions.sql import literal, literals, lookup
from cohortline.presets import MISSING_TOKENS

DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NON_NUMERIC_CHARS = r"[^0-9eE+\-.]+"

# Accepted boolean strings, in lowercase.
_FLAG_SPELLINGS = {
    "true": True,
    "1": True,
    "yes": True,
    "false": False,
    "0": False,
    "no": False,
}


def finite(number: str) -> str:
    """Cast to double, replacing NaN and infinity with null.

    ``x mod infinity`` is ``x`` for finite values and NaN otherwise. This evaluates the argument, often an
    expensive parse, only once.
    """
    return f"nanvl(mod(double({number}), double('inf')), NULL)"


def zero_if_infinite(number: str) -> str:
    """Replace infinite values with 0."""
    return f"IF(abs({number}) = double('inf'), 0D, {number})"


def parse_decimal(text: str, padding: str = "") -> str:
    """Parse ``text`` as a double, returning null unless it is a decimal number surrounded by the ``padding`` regex."""
    pattern = rf"\A{padding}{DECIMAL_NUMBER}{padding}\z"
    return f"double(regexp_substr({text}, {literal(pattern)}))"


def clean_number(text: str) -> str:
    """Parse a number leniently, stripping units and separators. '18 Gy' gives 18; '70-80' and 'Grade 2' give null.

    Most values are plain numbers and take a fast path that skips the regex.
    """
    is_plain_number = f"trim(LEADING '0123456789.-' FROM {text}) = ''"
    stripped = f"regexp_replace({text}, {literal(_NON_NUMERIC_CHARS)}, '')"
    return finite(f"try_cast(IF({is_plain_number}, {text}, {stripped}) AS DOUBLE)")


def strict_number(text: str) -> str:
    """Parse a number strictly, allowing only surrounding whitespace. ' 12 ' gives 12; '12d' and '1,234' give null."""
    return finite(parse_decimal(text, padding=r"\s*+"))


def yes_or_no(text: str) -> str:
    """Parse true/1/yes and false/0/no as booleans, and anything else as null. Case-insensitive; does not trim."""
    lowered = f"translate({text}, 'AEFLNORSTUY', 'aeflnorstuy')"
    return lookup(_FLAG_SPELLINGS, lowered)


def null_if_missing(text: str) -> str:
    """Replace empty strings and CSV missing-value tokens with null."""
    return f"IF({text} IN ({literals(MISSING_TOKENS)}), NULL, {text})"
