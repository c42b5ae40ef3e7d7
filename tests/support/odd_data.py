"""Synthetic source tables with low-cardinality, edge-case values, so that ties, gaps and collisions are common."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.rows import HEADER, csv_line

RECORDS, MESSAGES = 900, 400

_COLUMN_VALUES = {
    "block": ["HOT"] * 6
    + [
        " HOT ",
        "hot",
        "HOT\t",
        "ÉLAN WAY",
        "A, B",
        "B",
        "C",
        "\N{NO-BREAK SPACE}",
        " ",
        None,
    ],
    "iucr": ["0281"] * 3 + ["281", " 0820", "0820", "04a", "04A", "", None],
    "primary_type": ["THEFT", " theft", "BATTERY", "Fraude à l'aide", None],
    "description": ["SIMPLE", 'WITH "TOOL"', "GATE\\FENCE", None],
    "location_description": ["STREET"] * 3
    + ["street ", "OTHER", "__UNKNOWN__", "PATH,\nNORTH", "É", "Z", " ", None],
    "arrest": [True, False, False, None],
    "domestic": [True, False, None],
    "beat": ["1", "1|2", " 01", "10", "", None],
    "district": ["3", "2|3", " ", None],
    "ward": [2, 10, -3, None],
    "community_area": [7, 7, 7, 11, 0, -1, 300, None],
    "fbi_code": ["06", "08B", None],
    "x_coordinate": [0, 0, -1, -660, -661, 659, 660, 5000, 2**31 - 1, None],
    "y_coordinate": [0, 0, 0, -1, 1319, 1320, -(2**31), None],
    "year": [1999, None],
    "updated_on": [
        datetime(2019, 1, 1),
        datetime(2022, 1, 1),
        datetime(2022, 1, 1, microsecond=1),
        None,
    ],
    "latitude": [
        Decimal("41.5"),
        Decimal("41.500001"),
        Decimal("-999.999999"),
        Decimal(0),
        None,
    ],
    "longitude": [Decimal("-87.25"), Decimal("999.999999"), Decimal("-0.000001"), None],
}
# Pin the latest category of these IUCR codes, regardless of the categories assigned to them at random.
_LATEST_CATEGORIES = {"0281": "BATTERY", "0820": "THEFT", "04a": None}
# Leave gaps: one year and one month have no incidents.
_MONTHS = [
    (2017, 12),
    *((year, month) for year in (2019, 2020, 2021) for month in range(1, 13)),
]
_MONTHS.remove((2021, 6))
# Times skipped or repeated by a DST transition in the test time zone, plus day and year boundaries.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 2, 29),
    datetime(2020, 2, 29, 0, 0, 59),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    None,
]
_INVALID_VALUES = [
    {"crime_date": "02/30/2020 01:00:00 AM", "ward": "40000"},
    {"updated_on": "01/01/2020 13:00:00 PM"},
    {"arrest": "maybe", "block": "X" * 51},
    {"latitude": "999.9999995"},
    {"id": "1.5"},
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    exports = _generate_exports(rng)
    line_texts = [
        (export_id, text)
        for export_id, (_, _, lines) in exports.items()
        for text in lines
    ]
    lines = [
        {"line_id": 3 * n, "export_id": export_id, "line_text": text}
        for n, (export_id, text) in enumerate(line_texts)
    ]
    lines.append(
        {"line_id": -1, "export_id": 99, "line_text": csv_line(_record(rng, 7777))}
    )
    census_rows = [
        (7, 2010, 5000),
        (7, 2020, None),
        (11, 2020, 0),
        (-1, 2019, 30),
        (0, 2010, 9),
        (5, 2010, 1),
    ]
    crime_classes = {
        "BATTERY": "violent",
        "THEFT": "property",
        "FRAUDE À L'AIDE": "Violent",
        "ARSON": "other",
    }
    crimes = [_record(rng, record_id) for record_id in range(-5, RECORDS - 5)]
    for crime, (code, category) in zip(crimes, _LATEST_CATEGORIES.items()):
        crime.update(
            iucr=code, primary_type=category, crime_date=datetime(2021, 12, 30)
        )
    return {
        "crimes": crimes,
        "crime_updates": _generate_messages(rng),
        "export_files": [
            {
                "export_id": export_id,
                "file_name": "export.csv",
                "load_clean": load_clean,
                "header_line": header,
            }
            for export_id, (load_clean, header, _) in exports.items()
        ],
        "export_lines": rng.sample(lines, len(lines)),
        "area_population": [
            dict(zip(("community_area", "census_year", "population"), row))
            for row in census_rows
        ],
        "crime_classes": [
            {"primary_type": primary_type, "crime_class": crime_class}
            for primary_type, crime_class in crime_classes.items()
        ],
    }


def _record(rng: random.Random, record_id: int) -> dict:
    timestamp = datetime(*rng.choice(_MONTHS), 1) + timedelta(
        days=rng.randrange(28), hours=rng.choice([0, 5, 6, 12, 23])
    )
    return {
        "id": record_id,
        "case_number": rng.choice(
            [None, " ", f"C{rng.randrange(RECORDS)}", f" C{rng.randrange(RECORDS)}"]
        ),
        "crime_date": (
            rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else timestamp
        ),
        **{name: rng.choice(values) for name, values in _COLUMN_VALUES.items()},
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for update_id in range(MESSAGES):
        record_id = rng.choice([0, rng.randrange(RECORDS), RECORDS + rng.randrange(60)])
        sent_at = datetime(
            2022, rng.choice([1, 2, 4]), rng.randint(1, 3), rng.choice([0, 23])
        )
        new_dimension_values = rng.choice(
            [{}] * 8
            + [{"iucr": "NEW"}, {"block": "NEW", "location_description": "NEW"}]
        )
        messages.append(
            {
                "update_id": update_id,
                "sent_at": sent_at,
                **_record(rng, record_id),
                **new_dimension_values,
            }
        )
    messages += rng.choices(messages, k=MESSAGES // 10)
    return rng.sample(messages, len(messages))


def _generate_exports(
    rng: random.Random,
) -> dict[int, tuple[str | None, str | None, list[str]]]:
    """Generate (load_clean, header, lines) for each export ID. Some exports are deliberately malformed."""

    def make_valid_lines(*ids: int) -> list[str]:
        return [csv_line(_record(rng, record_id)) for record_id in ids]

    edge_case_lines = [
        "2020",
        '" +02021 ",,3/8/2020 2:5:0 am,"",NULL',
        csv_line(
            _record(rng, 2022),
            description='one\r\n\n"two",\nthree',
            arrest=" On",
            latitude="4.15e1",
        ),
        csv_line(_record(rng, 2023), updated_on="  ") + ',"' + "long, " * 30_000 + '"',
    ]
    return {
        1: ("false", HEADER, make_valid_lines(1, 1000)),
        2: (
            None,
            "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER.replace("id", '"id, old"', 1),
            make_valid_lines(*range(2000, 2020)),
        ),
        3: ("No", HEADER, edge_case_lines + make_valid_lines(*range(3000, 3040))),
        4: ("0", HEADER, make_valid_lines(3000, 4000)),
        5: ("0", HEADER, []),
        6: ("FALSE", HEADER, make_valid_lines(4000, 6000)),
        7: (
            "true",
            HEADER,
            make_valid_lines(7000)
            + [
                csv_line(_record(rng, 7001 + n), **invalid_fields)
                for n, invalid_fields in enumerate(_INVALID_VALUES)
            ],
        ),
        8: (" no", HEADER, [*make_valid_lines(8000, 8001), "+8000"]),
        9: ("off", HEADER, [*make_valid_lines(9000), ""]),
        10: ("true", f"{HEADER},extra", make_valid_lines(10_000)),
        11: ("true", None, []),
    }
