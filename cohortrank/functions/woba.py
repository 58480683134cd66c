"""Expressions for weighted on-base average (wOBA).

Season weights are stored in fixed point as two integers: thousandths (*points*) and the next six
decimal places (the *fine* part). All sums are therefore integers: they do not depend on row order
or partitioning, partial sums merge losslessly, and rates can be compared as exact fractions.
"""

from cohortrank.functions.columns import total
from cohortrank.functions.ratios import fraction_key, ratio

POINTS_PER_UNIT = 1000
FINE_PER_POINT = 10**6

# The standard wOBA formula: the event count for each weight, and the plate appearance denominator.
EVENTS = {
    "wbb": "{bb} - {ibb}",
    "whbp": "{hbp}",
    "w1b": "{h} - {h2b} - {h3b} - {hr}",
    "w2b": "{h2b}",
    "w3b": "{h3b}",
    "whr": "{hr}",
}
DENOMINATOR_TEMPLATE = "{ab} + {bb} - {ibb} + {hbp} + {sf}"

# A null required count makes any formula that uses it null. Optional counts were not recorded in
# early seasons and default to 0.
REQUIRED_COUNTS = ("ab", "h", "h2b", "h3b", "hr", "bb")
OPTIONAL_COUNTS = ("ibb", "hbp", "sf")
COUNTS = REQUIRED_COUNTS + OPTIONAL_COUNTS

_ROW_COUNTS = {
    **{count: f"CAST({count} AS BIGINT)" for count in REQUIRED_COUNTS},
    **{count: f"coalesce({count}, 0L)" for count in OPTIONAL_COUNTS},
}


def weighted_events(template: str) -> str:
    """Build the weighted sum of a batting row's event counts.

    ``template`` is the weight expression, with ``{}`` as a placeholder for each weight's name.
    """
    terms = (
        f"{template.format(n)} * ({event.format(**_ROW_COUNTS)})"
        for n, event in EVENTS.items()
    )
    return " + ".join(terms)


# Expressions over a batting row joined to its season's fixed-point weights.
ROW_POINTS = weighted_events("{}")
ROW_FINE = weighted_events("fine_{}")
ROW_DENOMINATOR = DENOMINATOR_TEMPLATE.format(**_ROW_COUNTS)
ROW_MISSING_REQUIRED_COUNTS = " OR ".join(
    f"{count} IS NULL" for count in REQUIRED_COUNTS
)

# Expressions over the `points` and `denominator` columns.
NUMERATOR = f"(points / {POINTS_PER_UNIT}D)"
WOBA = ratio("points", f"{POINTS_PER_UNIT}D * denominator")
WOBA_OR_NULL = ratio("points", f"{POINTS_PER_UNIT}D * denominator", undefined="NULL")
EXACT_RATE = fraction_key("points", "denominator")

# Expressions over `points`, `fine` and `denominator`. POINTS_WITH_FINE is for output only.
RATE_SUMS = {name: total(name) for name in ("points", "fine", "denominator")}
POINTS_WITH_FINE = f"points + fine / {FINE_PER_POINT}D"


def split_constants(**constants: str) -> dict[str, str]:
    """Split each season constant into integer points and ``fine_<name>``, keeping nine decimals."""
    parts = {}
    for name, value in constants.items():
        scaled = f"{value} * {POINTS_PER_UNIT}"
        residual = f"({scaled} - rint({scaled})) * {FINE_PER_POINT}"
        parts |= {
            name: f"bigint(rint({scaled}))",
            f"fine_{name}": f"bigint(rint({residual}))",
        }
    return parts


SPLIT_WEIGHTS = split_constants(**{name: name for name in EVENTS})


def fine_rate_sums(
    points: str = ROW_POINTS, fine: str = ROW_FINE, denominator: str = ROW_DENOMINATOR
) -> dict[str, str]:
    """Build the two :func:`fine_fraction` aggregates for rows joined to their ``SPLIT_WEIGHTS``."""
    return fine_fraction(total(points), total(fine), total(denominator))


def fine_fraction(
    points: str, fine: str, denominator: str, fine_denominator: str = "0"
) -> dict[str, str]:
    """Combine the integer and fine sums into a rate's ``points`` and ``denominator``.

    If there is a fine part, both are scaled up to make it an integer: the rate stays exact, but
    only their ratio is meaningful. For an ID with billions of plate appearances, scaling is
    skipped to avoid overflow, which loses less than one point.
    """
    limit = 2**62 // FINE_PER_POINT
    can_scale = (
        f"abs({points}) < {limit} AND abs({denominator}) < {limit // POINTS_PER_UNIT}"
    )
    factor = f"IF(({fine} != 0 OR {fine_denominator} != 0) AND {can_scale}, {FINE_PER_POINT}, 1)"
    fine_divisor = f"({FINE_PER_POINT} DIV {factor})"
    return {
        "points": f"{points} * {factor} + {fine} DIV {fine_divisor}",
        "denominator": f"{denominator} * {factor} + {fine_denominator} DIV {fine_divisor}",
    }


def to_points(constant: str) -> str:
    """Convert a season constant to points as a double, exact for up to three decimal places."""
    return f"round({constant} * {POINTS_PER_UNIT}D, 6)"
