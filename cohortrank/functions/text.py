"""Expressions for parsing numbers and fields from untrusted text.

Spark's built-in casts accept padding, plus signs and exponents. These rules are stricter, so that a
malformed value is detected instead of being silently parsed as a different number.
"""

from collections.abc import Sequence

from cohortrank.functions.columns import literal

# Limit to nine digits so the value always fits in an INT.
INTEGER = r"-?[0-9]{1,9}+"
DECIMAL = INTEGER + r"(?:\.[0-9]++)?"
WHOLE = INTEGER + r"(?:\.0++)?"
NUMBER_OF_ANY_LENGTH = r"-?[0-9]++(?:\.[0-9]++)?"

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Matches one RFC 4180 field and its trailing comma, capturing the text inside any enclosing quotes.
# Possessive quantifiers prevent a stack overflow in the regex engine on long note fields.
_CSV_FIELD = r'\G"?+((?<=")(?:[^"]++|"")*+(?=")|(?<!")[^,]*+)"?,'


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def blank_or_matching(checks: Sequence[tuple[str, str]]) -> str:
    """Check that the text in every ``(text, pattern)`` pair is null, empty or matches its pattern.

    Uses a single regex call per row. The patterns must not match a comma.
    """
    values = ", ".join(f"coalesce({text}, '')" for text, _ in checks)
    pattern = ",".join(f"(?:{pattern})?+" for _, pattern in checks)
    return matches(f"concat_ws(',', {values})", pattern)


def integer_or_zero(text: str) -> str:
    """Parse the text as an int, defaulting to 0 if it is null, blank, padded or not an integer."""
    return f"IF({matches(text, INTEGER)}, CAST({text} AS INT), 0)"


def number_or_null(text: str, pattern: str, sql_type: str) -> str:
    """Cast the text to ``sql_type`` if it matches the pattern, otherwise return null."""
    return f"IF({matches(text, pattern)}, CAST({text} AS {sql_type}), NULL)"


def lexicographic_sort_key(integer_text: str) -> str:
    """Encode an integer string of up to 15 characters as a bigint that sorts lexicographically.

    For example, '999' > '2000'. Spark needs a sort-based aggregation to find the maximum string
    per group; a numeric key avoids that sort.
    """
    nibbles = f"translate({integer_text}, '-0123456789', '123456789ab')"
    return f"CAST(conv(rpad({nibbles}, 15, '0'), 16, 10) AS BIGINT)"


def strip_white_space(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({text}, {literal(ASCII_WHITE_SPACE)})"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV line into an array of unquoted, untrimmed fields, stopping at a malformed quote.

    Unlike ``from_csv``, this preserves the field count, so an empty field can be distinguished
    from a missing one.
    """
    fields = f"regexp_extract_all(concat({line}, ','), {literal(_CSV_FIELD)}, 1)"
    # A line never contains a newline, so it is a safe delimiter while unescaping doubled quotes.
    # A higher-order function over the array would disable codegen for the entire parse.
    unescaped = rf"""split(replace(array_join({fields}, '\n'), '""', '"'), '\n', -1)"""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN NOT contains({line}, '""') THEN {fields}
             ELSE {unescaped} END"""
