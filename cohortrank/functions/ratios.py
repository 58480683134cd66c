"""Safe division, and exact ordering and rounding of integer fractions."""

from pyspark.sql import SparkSession

_SHIFT = float(2**48)


def ratio(numerator: str, denominator: str, undefined: str = "0D") -> str:
    """Return the quotient as a double, or ``undefined`` if the denominator is 0."""
    return f"IF(({denominator}) = 0, {undefined}, CAST({numerator} AS DOUBLE) / ({denominator}))"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator``, or 0 if the denominator is 0."""
    return ratio(f"100D * ({numerator})", denominator)


def fraction_floor(numerator: str, denominator: str) -> str:
    """Return the exact floor of a fraction of two bigints, or 0 if the denominator is 0."""
    num, denom = _with_positive_denominator(numerator, denominator)
    return f"(({num} - pmod({num}, {denom})) div {denom})"


def fraction_key(numerator: str, denominator: str) -> str:
    """Build a struct sort key that compares fractions of two bigints exactly.

    A double lacks the precision to distinguish the rates of two very long careers. The key holds
    the integer part, the first 48 fractional bits and the remainder, which distinguishes all
    fractions with denominators below 2**50. Modulo on doubles is exact, so slow decimal arithmetic
    is not needed. A fraction with denominator 0 is treated as 0.
    """
    num, denom = _with_positive_denominator(numerator, denominator)
    shifted = f"(pmod({num}, {denom}) * {_SHIFT}D)"
    remainder = f"({shifted} % {denom})"
    return (
        f"named_struct('whole', {fraction_floor(numerator, denominator)},"
        f" 'digits', rint(({shifted} - {remainder}) / {denom}), 'rest', {remainder} / {denom})"
    )


def format_fraction(numerator: str, denominator: str, places: int) -> str:
    """Format a fraction of two bigints with exactly ``places`` decimals, rounding half to even."""
    num, denom = _with_positive_denominator(numerator, denominator)
    quotient = f"CAST({num} AS DECIMAL(19, 0)) / CAST({denom} AS DECIMAL(19, 0))"
    return f"CAST(bround({quotient}, {places:d}) AS STRING)"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``calculate_woba(a, b)`` and ``calculate_percentage(a, b)`` as SQL functions.

    They return ``a / b`` and ``100 * a / b``, or 0 if ``b`` is 0. Spark inlines SQL functions
    into the calling query, so they add no runtime overhead.
    """
    bodies = {
        "calculate_woba": ratio("a", "b"),
        "calculate_percentage": percentage("a", "b"),
    }
    for name, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a DOUBLE, b DOUBLE)"
            f" RETURNS DOUBLE RETURN {body}"
        )


def _with_positive_denominator(numerator: str, denominator: str) -> tuple[str, str]:
    return (
        f"(({numerator}) * CAST(sign({denominator}) AS BIGINT))",
        f"greatest(abs({denominator}), 1L)",
    )
