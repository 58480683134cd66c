"""Synthetic, deliberately corrupted test data.

Edge cases that are rare in real data are frequent here: equal rates, tied positions, nulls,
negative and extreme counts, duplicate rows and keys, unusual IDs and years, and malformed text.
"""

import random
from datetime import datetime, timedelta

from cohortrank.sources.schemas import (
    APPEARANCES_SCHEMA,
    BATTING_SCHEMA,
    DATASET_SCHEMAS,
    STINT_KEY,
    WEIGHTS_SCHEMA,
)
from tests.builders import make_delivery_rows, make_csv_header

YEARS = [
    -25,
    999,
    *range(1950, 1957),
    *range(1973, 1977),
    *range(1993, 1997),
    *range(2014, 2023),
]
EDGE_CASE_IDS = [
    "a",
    "a ",
    " a",
    "A",
    "ä",
    "～",
    "\U0001f600",
    'say "hi"',
    "x,y",
    "back\\",
    "NA",
]
DIRTY_NUMERIC_STRINGS = [
    "",
    "NA",
    "?",
    "17*",
    "１２",
    " 7",
    "7 ",
    "+7",
    "1.0",
    "1e3",
    "1234567890",
    "-0",
    "007",
    "-",
]
HOT_ID = "unknown00"


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    player_ids = [*EDGE_CASE_IDS, *(f"p{i:03d}" for i in range(260))]
    weights = _weights(rng)
    batting = _batting(rng, player_ids)
    appearances = _generate_appearances(rng, batting)
    ballots = _generate_ballots(rng, [*player_ids, "never played"])
    datasets = {
        "woba": weights,
        "halloffame": ballots,
        "batting": batting,
        "appearances": appearances,
    }
    return {
        "woba_weights": weights,
        "batting": batting,
        "appearances": appearances,
        "halloffame": ballots,
        "batting_docs": [
            _stringify_row(rng, row, ["7\n", "1,2", None]) for row in batting
        ],
        "appearances_docs": [_stringify_row(rng, row, [None]) for row in appearances],
        "batting_updates": _generate_updates(rng, batting),
        "csv_lines": _add_line_ids(_generate_csv_lines(rng, datasets)),
        "stat_lines": _add_line_ids(_generate_stat_lines(rng, batting, appearances)),
        "export_lines": _add_line_ids(
            _generate_csv_lines(rng, _apply_export_formatting(rng, datasets))
        ),
    }


def _weights(rng: random.Random) -> list[dict]:
    rows = []
    for year in [*(year for year in YEARS if year not in (1953, 2022)), 1800, 10000]:
        row = {name: rng.randrange(600, 2200) / 1000 for name in WEIGHTS_SCHEMA.names}
        league_woba = rng.choice([0.315, 0.32, 0.333, 0.34, 0.35, 0.0, None])
        rows.append({**row, "yearid": year, "woba": league_woba})
    rows[3]["wobascale"] = None
    return rows


def _inject_null_or_extreme(rng: random.Random, row: dict, extremes: list) -> dict:
    """Return the row, occasionally replacing one field with a null or extreme value."""
    column = rng.choice(list(row)[2:])
    if rng.random() < 0.15:
        return {
            **row,
            column: rng.choice(extremes) if isinstance(row[column], int) else None,
        }
    return row


def _generate_stint(rng: random.Random, playerid: str, year: int) -> dict:
    row = {name: rng.randrange(0, 40) for name in BATTING_SCHEMA.names} | {
        "playerid": playerid,
        "yearid": year,
        "stint": rng.choice([1, 1, 2, None]),
        "teamid": rng.choice(["T1", "T2", "T3", "T4", "T5", "t1", None]),
        "lgid": rng.choice(["AL", "NA", "it's", None]),
        "ab": rng.choice([0, 1000, 1000, 1500, 1500, 2000, 2001]),
        "h": rng.randrange(300, 600),
        "bb": rng.randrange(30, 90),
    }
    return _inject_null_or_extreme(rng, row, [None, None, -1, -9000, 2**31 - 1])


def _batting(rng: random.Random, player_ids: list[str]) -> list[dict]:
    careers: list[list[dict]] = []
    for playerid in rng.sample(player_ids, len(player_ids)):
        if careers and rng.random() < 0.3:
            source_stints = rng.choice(careers)[rng.choice([0, 0, 0, 1]) :]
            careers.append([{**row, "playerid": playerid} for row in source_stints])
        else:
            start = rng.randrange(len(YEARS))
            years = [*YEARS, 10000][start : start + rng.randrange(1, 8)]
            careers.append([_generate_stint(rng, playerid, year) for year in years])
    rows = [row for career in careers for row in career]
    rows += [
        _generate_stint(rng, HOT_ID, rng.choice(YEARS)) for _ in range(len(rows) // 2)
    ]
    return rows + rng.sample(rows, 30)


def _generate_appearances(rng: random.Random, batting: list[dict]) -> list[dict]:
    player_seasons = dict.fromkeys((row["playerid"], row["yearid"]) for row in batting)
    rows = []
    for playerid, year in [*player_seasons, ("only fielded", 1950)]:
        if not playerid.endswith("13"):
            row = {
                name: rng.choice([0, 0, 0, 0, 0, 10])
                for name in APPEARANCES_SCHEMA.names
            }
            row |= {"playerid": playerid, "yearid": year, "teamid": "T1", "lgid": "AL"}
            rows.append(_inject_null_or_extreme(rng, row, [None, None, -10, 2**31 - 1]))
    return rows + rng.sample(rows, 30)


def _generate_ballots(rng: random.Random, player_ids: list[str]) -> list[dict]:
    notes = [None, None, "", 'a, "b" \\', '"', '""', " 票数 ", 'long, "note" ' * 2000]
    rows = [
        {
            "playerid": rng.choice(player_ids),
            "yearid": rng.choice([1958, 1960, 1961, 1980, 1999, 2005, 2020]),
            "votedby": rng.choice(["Guild", "Panel", None]),
            "ballots": rng.choice([0, 16, 400, None]),
            "needed": 12,
            "votes": rng.choice([0, 5, 5, -(2**31), None]),
            "inducted": rng.choice(["Y", "Y", "Y", "N", "N", "y", "Y ", None]),
            "category": rng.choice(["Player"] * 6 + ["Manager", "player", None]),
            "needed_note": rng.choice(notes),
        }
        for _ in range(380)
    ]
    return rows + rng.sample(rows, 30)


def _generate_updates(rng: random.Random, batting: list[dict]) -> list[dict]:
    targets = [*rng.sample(batting, 70), _generate_stint(rng, "newcomer", 2021)]
    # 02:30 on 2025-03-09 does not exist in time zones that observe North American DST.
    timestamps = [
        datetime(2025, 3, 9, 1, 30),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 8, 1, 23, 59),
    ]
    rows = []
    for update_id in rng.sample(range(1000), 200):
        target, issued_at = rng.choice(targets), rng.choice(timestamps)
        delay = timedelta(
            seconds=rng.choice([-0.5, 10.9, 3600, 3600.000001, 86400 * 20])
        )
        metadata = {
            "update_id": update_id,
            "issued_at": issued_at,
            "received_at": issued_at + delay,
        }
        op = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        payload = {} if op == "delete" else _generate_stint(rng, "", 0)
        rows.append(
            {
                **metadata,
                "op": op,
                **payload,
                **{name: target[name] for name in STINT_KEY},
            }
        )
    return rng.sample(rows * 2, 330)


def _stringify_row(rng: random.Random, row: dict, extra_dirty_values: list) -> dict:
    string_row = {
        name: "" if value is None else str(value) for name, value in row.items()
    }
    if rng.random() < 0.12:
        name = rng.choice(list(row)[1:])
        string_row[name] = rng.choice(
            DIRTY_NUMERIC_STRINGS
            if name == "yearid"
            else DIRTY_NUMERIC_STRINGS + extra_dirty_values
        )
    return string_row


def _format_csv_line(values: list[str], quote_all: bool) -> str:
    def format_field(value: str) -> str:
        skip_quoting = not quote_all and "," not in value and '"' not in value
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, values))


def _generate_csv_lines(
    rng: random.Random, datasets: dict[str, list[dict]]
) -> list[dict]:
    result = []
    for dataset, rows in datasets.items():
        for file_index, file_rows in enumerate([rows[::2], rows[1::2], []]):
            columns = rng.sample(
                DATASET_SCHEMAS[dataset].names, len(DATASET_SCHEMAS[dataset])
            )
            header = _format_csv_line(
                make_csv_header(columns), quote_all=file_index == 1
            )
            string_rows = [_stringify_row(rng, row, ["1,2"]) for row in file_rows]
            records = [
                [string_row[column] for column in columns] for string_row in string_rows
            ]
            if records:
                records += [
                    records[0][:3],
                    [*records[1], "surplus"],
                    [""] * len(columns),
                    [" "],
                ]
            lines = [
                _format_csv_line(record, quote_all=file_index == 1)
                for record in records
            ]
            lines += ["", header] if lines else []
            lines = [header, *rng.sample(lines, len(lines))]
            result += make_delivery_rows(dataset, f"{dataset} {file_index}.csv", lines)
    return rng.sample(result, len(result))


def _apply_export_formatting(
    rng: random.Random, datasets: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Format some integers as decimals (e.g. 12.0) and add revised five-decimal weights."""

    def format_value(value):
        if isinstance(value, float):
            return f"{value + rng.randrange(100) / 1e5:.5f}"
        return (
            f"{value}{rng.choice(['', '.0', '.00'])}"
            if isinstance(value, int)
            else value
        )

    revised_datasets = datasets | {"woba": datasets["woba"] + datasets["woba"][::3]}
    return {
        dataset: [
            {name: format_value(value) for name, value in row.items()} for row in rows
        ]
        for dataset, rows in revised_datasets.items()
    }


def _generate_stat_lines(
    rng: random.Random, batting: list[dict], appearances: list[dict]
) -> list[dict]:
    batting_cols = "playerid yearid ab h h2b h3b hr".split()
    appearance_cols = (
        "playerid yearid g_all g_batting g_defense".split()
        + APPEARANCES_SCHEMA.names[8:19]
    )
    lines = [
        "",
        " \t",
        "playerID,yearID",
        " playerID,1950,1,1,0,0,0",
        "a,1950",
        ",1950,9,3,0,0,0",
    ]
    lines += ["a,1951,5,2,0,0,0", "a,1951,-5,2,0,0,0", "a,1950,1,1,0,0,0 ", "," * 21]
    for rows, columns, padding in (
        (batting, batting_cols, []),
        (appearances, appearance_cols, [*"?????", ""]),
    ):
        for row in rows:
            string_row = _stringify_row(
                rng, {column: row[column] for column in columns}, []
            )
            prefix = rng.choice(["", "", " ", "\t"])
            suffix = rng.choice(["", "\r", " \f\v"])
            lines.append(prefix + ",".join([*string_row.values(), *padding]) + suffix)
    return [{"line": line} for line in lines]


def _add_line_ids(rows: list[dict]) -> list[dict]:
    return [{**row, "line_id": line_id} for line_id, row in enumerate(rows)]
