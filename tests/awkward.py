"""Generate a full set of synthetic source tables with frequent nulls, ties, duplicates and malformed text."""

import math
import random

from kerbline.schemas import AREA, CRASH_SCHEMA, POPULATION_SCHEMA, RELEASE_SCHEMAS
from tests import builders

SHARP_S = "\N{LATIN SMALL LETTER SHARP S}"
AREAS = [
    *(
        f"{name} {suffix}"
        for name in ("Alder", "Birch", "Elm")
        for suffix in ("City", "Shire", "Aboriginal Shire")
    ),
    *(
        f"Stra{SHARP_S}e Town",
        "ALDER City",
        "alder city",
        "O'Fir, East Region",
        "Gum/Tree=1% Town",
        "Nil Shire",
    ),
    *("City", "Unknown", "unknown", "NA", "Oak  Town"),
    *("\N{DECIDUOUS TREE} Town", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"),
]
POPULATION_NAMES = [
    "Alder (Qld)",
    "\tBIRCH",
    "Birch",
    "STRASSE",
    "O'Fir, East",
    "city",
    "Unknown",
    "Yew",
]
POPULATION_NAMES += [" ", "", None, None]
STREETS = [
    "Ash St",
    "ASH ST",
    "Bay Rd",
    "Cove Ln",
    "Dale Av",
    "Eyre Hwy",
    "Fen Ct",
    'Gap, "The"',
    "Hill\nTop",
]

_VALUES_BY_COLUMN = {
    AREA: AREAS,
    "crash_ref_number": [f"{number:04}" for number in range(1500)] + ["0007"] * 200,
    "crash_year": [1999, 2001, 2002, 2004, 2015, 2018, 2019, 2025, 2026]
    + [2020, 2021, 2022, 2023, 2024] * 4,
    "crash_month": ["January", "February", "June", "december"],
    "crash_street": STREETS,
    "crash_street_intersecting": STREETS + [None] * 20,
    "crash_longitude": [137.0, 154.0, 0.0, math.nan, math.inf]
    + [150 + step / 128 for step in range(12)],
    "crash_latitude": [-30.0, -9.0, 150.0, math.nan]
    + [-25 - step / 128 for step in range(12)],
}


def _random_value(field, rng):
    if rng.random() < 0.08:
        return None
    is_string = field.dataType.simpleString() == "string"
    default_values = (
        ["Yes", "Yes", "yes", "Unknown"] if is_string else [0, 0, 1, 1, 9, -1]
    )
    value = rng.choice(_VALUES_BY_COLUMN.get(field.name, default_values))
    if is_string and rng.random() < 0.2:
        return rng.choice(
            [
                f" {value}\t",
                f"\N{NO-BREAK SPACE}{value}\N{IDEOGRAPHIC SPACE}",
                "",
                "\N{EM SPACE} ",
            ]
        )
    return value


def _rows(schema, count, rng):
    rows = [
        {field.name: _random_value(field, rng) for field in schema}
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _generate_population(rng):
    return [
        builders.area(name, lga_code_2025=f"0{code}")
        | {
            column: rng.choice([None, 0, 1000, 1000, 2500, 40000])
            for column in POPULATION_SCHEMA.names[2:]
        }
        for code, name in enumerate(POPULATION_NAMES)
    ] + [builders.area("Nil", 0)]


def _generate_revisions(crashes, rng):
    revised_crashes = _rows(CRASH_SCHEMA, 150, rng) + crashes[:60]
    hour_offsets = [0, 13, 23, 24, 900]
    withdrawn_values = [True, False, False, None]
    rows = [
        builders.revision(
            revision_id, None, rng.choice(hour_offsets), rng.choice(withdrawn_values)
        )
        | row
        for revision_id, row in enumerate(revised_crashes)
    ]
    return rows + rows[::5]


def _generate_next_release(crashes, revisions, rng):
    incorporated_rows = [
        {name: row[name] for name in CRASH_SCHEMA.names} for row in revisions[:80]
    ]
    rows = crashes[100:] + incorporated_rows + _rows(CRASH_SCHEMA, 40, rng)
    notice_args = [("next_release", 23, row["crash_year"], 1) for row in rows[1:]] + [
        ("next_release", 0, None, 1)
    ]
    notice_args += [
        ("next_release", 13, 1990, None),
        ("Next_Release", 900, 2020, 5),
        ("crash_locations", 0, 2020, -1),
    ]
    return {
        "next_release": rows,
        "release_notices": [builders.notice(*args) for args in notice_args],
    }


def _build_responses(payloads):
    return [
        builders.response(name, day, payload)
        for day, (name, payload) in enumerate(payloads.items())
    ]


def _generate_downloads(rng):
    first_release = {
        name: _rows(schema, 60, rng) for name, schema in RELEASE_SCHEMAS.items()
    }
    second_release = {
        name: rows[20:] + _rows(RELEASE_SCHEMAS[name], 30, rng)
        for name, rows in first_release.items()
    }
    second_release["vehicle_types"] = []
    malformed_csv = (
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + '"Crash, Year", crashRefNumber ,CRASH_YEAR,Age 75+\r\n'
    )
    malformed_csv += "2021.9,a,1\n\n+2003\r\n x ,b,,,,\n"
    files = builders.make_release_files(first_release) + builders.make_release_files(
        second_release, "v2"
    )
    files.append(
        {
            "file_id": -1,
            "url": builders.url("crash_locations", "v2"),
            "content": malformed_csv,
        }
    )
    files.append({**files[0], "file_id": -2})

    v1_entries = builders.make_catalogue_entries()
    v2_entries = builders.make_catalogue_entries("v2")
    catalogue_payloads = {
        "z oldest": builders.make_catalogue_response(v1_entries),
        "again": builders.make_catalogue_response(v2_entries + v1_entries),
        "../by hand*": builders.make_catalogue_response([{"id": "other"}, *v2_entries]),
        "short": builders.make_catalogue_response(v1_entries[2:]),
        "dead": builders.make_catalogue_response(
            v1_entries + [{"id": v1_entries[0]["id"]}]
        ),
        "text": {"success": "true", "result": {"resources": v1_entries}},
        "bare": {"success": True},
        "list": [builders.make_catalogue_response(v1_entries)],
        "cut": '{"success": true, "res',
        "none": None,
    }
    areas = _generate_population(rng)
    malformed_areas = [{"erp_2001": 1.5, "erp_2002": "7", "lga_name_2025": "NA"}, {}]
    population_payloads = {
        "z oldest": builders.features(areas),
        "again": builders.features(areas[3:] + _generate_population(rng)[5:8]),
        "short": builders.features([]),
        "bare": builders.features(areas, state=4),
        "../by hand*": builders.features(_generate_population(rng) + malformed_areas),
        "dead": {"error": None, **builders.features(areas)},
        "cut": '{"features": [',
    }
    return {
        "expected_resources": builders.expected_resources(),
        "source_files": files,
        "catalog_responses": _build_responses(catalogue_payloads),
        "population_responses": _build_responses(population_payloads),
    }


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    row_counts = {"crash_locations": 1200}
    tables = {
        name: _rows(schema, row_counts.get(name, 200), rng)
        for name, schema in RELEASE_SCHEMAS.items()
    }
    tables |= _generate_downloads(rng) | {
        "lga_population": _generate_population(rng),
        "crash_revisions": _generate_revisions(tables["crash_locations"], rng),
    }
    return tables | _generate_next_release(
        tables["crash_locations"], tables["crash_revisions"], rng
    )
