"""Expressions for games by fielding position and the most played position."""

from collections.abc import Mapping

from cohortrank.functions.columns import literal

# Maps each position label to the appearances columns summed for it. Ties in games played are
# broken in favor of the position listed first.
PositionScheme = Mapping[str, tuple[str, ...]]

_INFIELD = {
    "C": ("g_c",),
    "P": ("g_p",),
    "1B": ("g_1b",),
    "2B": ("g_2b",),
    "3B": ("g_3b",),
    "SS": ("g_ss",),
}
SUMMED_OUTFIELD: PositionScheme = {
    **_INFIELD,
    "DH": ("g_dh",),
    "OF": ("g_lf", "g_cf", "g_rf"),
}
OUTFIELD_FIRST: PositionScheme = {**_INFIELD, "OF": ("g_of",), "DH": ("g_dh",)}


def total_column(label: str) -> str:
    """Return the name of the column that holds a position's total games."""
    return f"total_g_{label.lower()}"


def game_total_aggregates(scheme: PositionScheme) -> dict[str, str]:
    """Build aggregates that sum games by position, keyed by column name. Nulls count as 0."""
    return {
        total_column(label): "sum("
        + " + ".join(f"coalesce({c}, 0L)" for c in columns)
        + ")"
        for label, columns in scheme.items()
    }


def max_position_games(scheme: PositionScheme) -> str:
    """Return the highest of the totals from :func:`game_total_aggregates`."""
    return f"greatest({', '.join(total_column(label) for label in scheme)})"


def most_played(scheme: PositionScheme) -> str:
    """Return the position label with the highest total from :func:`game_total_aggregates`."""
    labels = ", ".join(literal(label) for label in scheme)
    totals = ", ".join(total_column(label) for label in scheme)
    max_index = (
        f"CAST(array_position(array({totals}), {max_position_games(scheme)}) AS INT)"
    )
    return f"element_at(array({labels}), {max_index})"
