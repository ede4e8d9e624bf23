"""Generate small synthetic input tables that cover edge cases.

Keys and values have low cardinality, so duplicates, ties and conflicts are common.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from equipanel import schema
from equipanel.catalog import DEFAULT_CATALOG, Indicator
from tests import samples
from tests.samples import INF, NAN

_CODES = [f"C{number:02d}" for number in range(24)]
_NON_COUNTRY_CODES = [None, "", " ", "c01", " C02", "EAST", "WEST", "OLD"]
_EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "--",
    " Padded ",
    'The "Free", Isles',
    "Two\r\nLines",
    "back\\slash\\",
    "NA",
    "Côte",
    "Co\u0302te",
    "COTES",
    "x",
    "\U00020000 Isle",
    "Ａ Isle",
]
_EDGE_CASE_YEARS = [None, 215, 1970, 2009, 2025, 2031, 20201, -5, 2**31 - 1]
_EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    -0.0,
    0.0625,
    0.5015,
    250.0,
    1000.0,
]
_BREAKDOWNS = [
    *[(None, None)] * 6,
    ("sex", "female"),
    ("sex", "male"),
    ("sex", "Male"),
    ("sex", None),
    (None, "rural"),
    ("wealth", "poorest"),
    ("wealth", "richest"),
    ("", ""),
]
_RAW_CELL_VALUES = [
    *"88.5|+88.5|.5|5.|1e1|1E-2|-0|inf|-Infinity|+INF|2015.5|2020.0|-0.9|3e9".split(
        "|"
    ),
    *"..|NA|NaN|<5|88,5|88.5%|1d|1f|1_000|0x10|1e|.|+|+-1|2019/20||٣|\u00a05".split(
        "|"
    ),
    " 7 ",
    "\t7\n",
    " ",
    None,
]
_CATALOG = [
    *DEFAULT_CATALOG,
    Indicator("OUT/OF=SCHOOL %", "Participation", "Out, of school", scoring="lower"),
    Indicator("it's constant", "Teachers", "Constant", scoring="lower"),
    Indicator("1.10", "Learning", "Looks like a number", "ratio", "National"),
    Indicator("never reported", "Equity", "Absent"),
]
_WEIGHTS = [
    ("uneven", "Learning", 3.0),
    ("uneven", "Teachers", 0.25),
    ("uneven", "No such bucket", 9.0),
    *[
        ("faulty", b, w)
        for b, w in zip(DEFAULT_CATALOG.buckets, [None, NAN, INF, -1.0, 0.0, 2.0])
    ],
    *[("one bucket", b, float(b == "Equity")) for b in DEFAULT_CATALOG.buckets],
]
_SHEET_COLUMNS = {
    "raw_bank_wide": "country_name country_code indicator_name indicator_code y2019 y2020 unnamed",
    "raw_portal_wide": "geo_area_name sex locality wealth disability units footnote y2019 y2020",
    "raw_plain_wide": "country code y2019 y2020 y20201 yr2021",
    "raw_long": "location_name ref_area time_period obs_value subgroup footnote",
}


def write_edge_case_tables(output_dir: Path, seed: int = 0, n_rows: int = 2_400) -> str:
    """Write every input table to `output_dir`, with about `n_rows` distinct observations."""
    rng = random.Random(seed)
    ids = [entry.indicator_id for entry in _CATALOG[:-1]] + ["not in the catalog", ""]

    def maybe_edge_case(default, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def random_area() -> tuple:
        code = rng.choice(_CODES[: rng.randint(1, len(_CODES) - 1)])
        return maybe_edge_case(code, _NON_COUNTRY_CODES), maybe_edge_case(
            f"Land {code}", _EDGE_CASE_NAMES
        )

    def random_observation() -> tuple:
        indicator_id = rng.choice(ids)
        value = maybe_edge_case(rng.randint(0, 40) * 2.5, _EDGE_CASE_VALUES)
        if indicator_id == "it's constant":
            value = rng.choice([7.0, None, INF])
        year = maybe_edge_case(rng.randint(2011, 2024), _EDGE_CASE_YEARS)
        return (*random_area(), year, indicator_id, value, *rng.choice(_BREAKDOWNS))

    def random_cell(column: str):
        if column in ("sex", "locality", "wealth", "disability"):
            return rng.choice(
                [None, "", " Female ", "TOTAL", "BothSex", "ALLAREA", "\tRURAL"]
            )
        if column in ("country_code", "code", "ref_area"):
            return random_area()[0]
        return (
            random_area()[1]
            if column.endswith(("_name", "country"))
            else rng.choice(_RAW_CELL_VALUES)
        )

    def with_duplicates(records: list) -> list:
        return (
            records + records[: len(records) // 10] + records[:1] * (len(records) // 2)
        )

    def write_table(name: str, records: list, table_schema: StructType) -> None:
        shuffled = rng.sample(records, len(records))
        pq.write_table(
            samples.make_arrow_table(shuffled, table_schema),
            output_dir / f"{name}.parquet",
        )

    observations = [
        samples.make_observation(*random_observation()) for _ in range(n_rows)
    ]
    # Add many detailed breakdowns for a single country and year, with observation status set.
    for i in range(n_rows // 10):
        breakdown = rng.choice(
            [
                ("district", maybe_edge_case(str(i % 9), [None])),
                random_observation()[5:],
            ]
        )
        detail_row = samples.make_observation(
            "C00", "Land C00", 2020, *random_observation()[3:5], *breakdown
        )
        observations.append(
            (*detail_row[:-2], rng.random() < 0.2, rng.choice([None, "E", "P", "I"]))
        )
    revised = [
        obs
        for obs in (random_observation() for _ in range(n_rows // 4))
        if obs[3] in ids[3:]
    ]
    revisions = [
        samples.make_revision(
            i,
            rng.randrange(4) * 30 + ids.index(obs[3]) % 2,
            *obs[:4],
            maybe_edge_case(obs[4], _EDGE_CASE_VALUES),
            *obs[5:],
            hours_late=rng.choice([0, 0.5, 168, 168.001, 2000]),
        )
        for i, obs in enumerate(revised * 3)
    ]
    countries = [
        (
            code,
            f"Land {code}",
            rng.choice(["EAST", "EAST", "WEST", "C00", None]),
            rng.choice(["North", "South", None]),
            rng.choice(["low", "high", None]),
            rng.choice([None, 0, -3, 10, 700, 2 * 10**9]),
        )
        for code in _CODES
    ]
    aliases = [(f"Land {code}", code) for code in _CODES[2:]]
    aliases += [("cote", "C01"), ("COTE", "C01"), ("Padded", "C01"), ("padded!", "C02")]
    aliases += [("-", "C03"), ("y", "C04"), ("Isle", "C05")]
    landing_files = {
        f"a/wb_{samples.COMPLETION}.zip": samples.make_world_bank_archive(),
        f"a/unesco/{samples.PRESCHOOL}.csv": samples.csv_file(samples.SDG_PORTAL_ROWS),
        f"a/unesco/{samples.PRESCHOOL}.xlsx": samples.workbook(samples.SDG_PORTAL_ROWS),
        f"a/unesco/{samples.PARITY}.CSV": b"",
        f"a/b/unesco/{samples.PARITY}.csv": b"",
        f"/unesco/{samples.PARITY}.xls": b"",
        "strays only/unesco/1.10.csv": b"",
        f"wb_{samples.COMPLETION}.zip": b"",
    }

    write_table(
        "observations", with_duplicates(observations), schema.OBSERVATIONS_SCHEMA
    )
    write_table("revisions", with_duplicates(revisions), schema.REVISIONS_SCHEMA)
    write_table("countries", countries, schema.COUNTRIES_SCHEMA)
    write_table("country_aliases", aliases, schema.ALIASES_SCHEMA)
    write_table("indicator_catalog", _CATALOG, schema.CATALOG_SCHEMA)
    write_table("bucket_weights", _WEIGHTS, schema.BUCKET_WEIGHTS_SCHEMA)
    write_table(
        "landing_files", list(landing_files.items()), schema.LANDING_FILES_SCHEMA
    )
    for name, header in _SHEET_COLUMNS.items():
        columns = header.split()
        raw_rows = [
            (rng.choice(ids), *map(random_cell, columns)) for _ in range(n_rows // 8)
        ]
        raw_schema = schema.build_schema(
            **dict.fromkeys(["indicator_id", *columns], schema.STRING)
        )
        write_table(name, with_duplicates(raw_rows), raw_schema)
    return str(output_dir)
