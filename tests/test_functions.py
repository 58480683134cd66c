"""Compare row-level SQL expressions with plain Python equivalents."""

import csv
import io
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrank.functions import ratios, text, woba
from cohortrank.functions.columns import floor_to, literal
from tests.builders import make_df


def evaluate(spark, schema: str, rows: list, expression: str) -> list:
    return [
        row[0] for row in make_df(spark, schema, rows).selectExpr(expression).collect()
    ]


def safe_fraction(numerator: int, denominator: int) -> Fraction:
    return Fraction(numerator, denominator) if denominator else Fraction(0)


def test_fraction_key_matches_exact_fraction_ordering_and_ties(spark):
    rng = random.Random(1)
    pairs = [(num, denom) for num in range(-6, 7) for denom in range(-6, 7)]
    for _ in range(300):
        value = Fraction(rng.randrange(1, 2**58), rng.randrange(2**48, 2**49))
        num, denom = value.as_integer_ratio()
        # Add the closest fraction below this one that has a smaller denominator.
        neighbor_denom = pow(num, -1, denom)
        pairs += [(num, denom), ((num * neighbor_denom - 1) // denom, neighbor_denom)]
        pairs += [(-2 * num, -2 * denom), (-num, denom)]
    rank_expr = f"dense_rank() OVER (ORDER BY {ratios.fraction_key('a', 'b')})"
    ranked = (
        make_df(spark, "a long, b long", pairs)
        .selectExpr("a", "b", rank_expr)
        .collect()
    )
    values = sorted({safe_fraction(*pair) for pair in pairs})
    assert all(
        values[rank - 1] == safe_fraction(num, denom) for num, denom, rank in ranked
    )


@pytest.mark.parametrize("places", [2, 6])
def test_format_fraction_rounds_half_to_even(spark, places):
    tie_denom = 2 * 10**places
    pairs = [(num, tie_denom) for num in range(-9, 10)] + [
        (5, 0),
        (1, 3),
        (2, -3),
        (300, 3),
    ]
    pairs += [
        (10**6 * num + offset, 10**6 * tie_denom)
        for num in (1, 3)
        for offset in (-1, 1)
    ]
    expected = [
        f"{Decimal(round(safe_fraction(*p) * 10**places)).scaleb(-places):f}"
        for p in pairs
    ]
    actual = evaluate(
        spark, "a long, b long", pairs, ratios.format_fraction("a", "b", places)
    )
    assert actual == expected


def test_floor_functions_round_toward_negative_infinity(spark):
    pairs = [(7, 2), (-7, 2), (7, -2), (6, 2), (1, 0)]
    actual = evaluate(spark, "a long, b long", pairs, ratios.fraction_floor("a", "b"))
    assert actual == [3, -4, -4, 3, 0]
    years = [(1999,), (2000,), (-1,)]
    assert evaluate(spark, "year long", years, floor_to("year", 10)) == [
        1990,
        2000,
        -10,
    ]


def test_sql_functions_guard_against_division_by_zero(spark):
    ratios.register_sql_functions(spark)
    calls = "calculate_woba(1, 4), calculate_woba(1, 0), calculate_percentage(1, 4)"
    row = spark.sql(f"SELECT {calls}, calculate_percentage(1, 0)").first()
    assert tuple(row) == (0.25, 0.0, 25.0, 0.0)


def test_weights_convert_to_points_without_losing_precision(spark):
    weights = [(0.693,), (1.005,), (None,), (0.69325,)]
    points = evaluate(spark, "wbb double", weights, woba.to_points("wbb"))
    assert points == [693, 1005, None, 693.25]
    integer_expr, fractional_expr = woba.split_constants(wbb="wbb").values()
    assert evaluate(spark, "wbb double", weights, integer_expr) == [
        693,
        1005,
        None,
        693,
    ]
    assert evaluate(spark, "wbb double", weights, fractional_expr) == [
        0,
        0,
        None,
        250_000,
    ]


def test_integer_or_zero_parses_only_plain_integers(spark):
    valid_cases = {"7": 7, "-7": -7, "007": 7, "999999999": 999999999}
    # Synthetic malformed values.
    malformed = [
        "",
        None,
        " 7",
        "7 ",
        "7\n",
        "+7",
        "7.0",
        "1e3",
        "７",
        "1234567890",
        "-",
    ]
    rows = [(value,) for value in (*valid_cases, *malformed)]
    expected = [*valid_cases.values(), *[0] * len(malformed)]
    assert (
        evaluate(spark, "value string", rows, text.integer_or_zero("value")) == expected
    )


def test_blank_or_matching_rejects_embedded_commas(spark):
    predicate = text.blank_or_matching([("a", text.INTEGER), ("b", text.DECIMAL)])
    rows = [("1", "2.5"), (None, ""), ("1,2", None), ("1.5", "2")]
    assert evaluate(spark, "a string, b string", rows, predicate) == [
        True,
        True,
        False,
        False,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a, "\\é$', max_size=5), min_size=1), min_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert (
        evaluate(spark, "line string", lines, text.parse_csv_fields("line")) == records
    )


def test_parse_csv_fields_handles_long_fields_and_stops_at_malformed_quotes(spark):
    note = 'a "b", ' * 100_000
    lines = [('1,"' + note.replace('"', '""') + '",2',), ('1,"open,2',), ('1,"a"b,2',)]
    actual = evaluate(spark, "line string", lines, text.parse_csv_fields("line"))
    assert actual == [["1", note, "2"], ["1"], ["1"]]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.app.name}", "a\nb"]
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
