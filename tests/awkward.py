"""Generators for small edge-case input tables with dirty values, ties and key collisions.

All data is synthetic, and the corrupted text is intentional.
"""

import datetime as dt
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from arpent import schemas
from arpent.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# (department, commune number) pairs, skewed so that the first gets a third of the sales.
_LOCATION_CODES = [("92", "7")] * 5 + [
    ("06", "88"),
    ("6", "88"),
    ("2A", "4"),
    ("971", "101"),
    ("75", "108"),
    ("75", "102"),
    ("69", "383"),
    ("13", "201"),
    ("91", "42"),
    ("91", "43"),
]

_DIRTY_VALUES = {
    "date_mutation": [
        None,
        "2024-02-03",
        "31/02/2024",
        "29/02/2024",
        "01/01/1899",
        "1/2/2024",
        "",
    ],
    "no_disposition": [None, "1", "000002"],
    "nature_mutation": [None, "VENTE", "Vente ", "Echange"],
    "valeur_fonciere": [
        None,
        "",
        "0",
        "-0,0",
        "-5",
        "1",
        "1.234,5",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "\t2E5 ",
        "+150000.",
        ",5e6",
        "9000000",
        "\u0661\u0662\u0663",
    ],
    "no_voie": [None, "2"],
    "voie": [None, "", 'RUE "HAUTE"', "A|B", " RUE ", "C:\\RUE\\", "#1", "X" * 5000],
    "commune": [None, "", ' L\'ÎLE, "HAUTE" ', "NA", "HOMONYM"],
    "code_departement": [
        None,
        "",
        " ",
        "\t92",
        "92\xa0",
        "\u300006",
        "2a",
        "9/2",
        "9%32",
        "1234",
    ],
    "code_commune_dvf": [None, "", "007", "7.0", " 7 ", "1234", ".5"],
    "type_local": [None, "", "maison", "Appartement ", "De\u0301pendance", "Garage"],
    "surface_reelle_bati": [None, "0", "-3", "50,00", "45,5", "50 m²", "1"],
    "nombre_pieces_principales": [None, "0", "007", "1000", " 2", "2.0"],
    "parcelle": [None, ""],
    "no_lot": [None, "9"],
}

_EXTRA_LINE_OVERRIDES = [
    {},
    {"no_lot": "2"},
    {"type_local": "Dépendance", "surface_reelle_bati": "0"},
    {"type_local": None, "surface_reelle_bati": None},
    {"type_local": None, "surface_reelle_bati": None},
    {"surface_reelle_bati": "33"},
    {"type_local": "Local industriel. commercial ou assimilé"},
]

_INCOMES = [
    ("92007", 24000.0),
    ("92007", 1.0),
    ("6088", 24000.0),
    ("06088", 2.0),
    ("2A004", 0.0),
    ("97101", math.nan),
    ("75056", 30000.0),
    ("75102", None),
    ("69123", 24000.0),
    ("91042", 21000.0),
    (" 91043", 5.0),
    ("200054781", math.inf),
    (None, 3.0),
    (None, 4.0),
    ("", 6.0),
    ("13201", -100.0),
]


def make_tables(seed):
    """Generate all input tables as lists of dicts."""
    rng = random.Random(seed)
    lines = _lines(rng, 2500)
    sampled = [
        row
        for row in lines
        if row["code_departement"] in ("06", "2A") and rng.random() < 0.8
    ]
    reissued = [
        (
            {**row, "valeur_fonciere": None}
            if row["code_departement"] == "2A"
            else _inject_dirty_values(rng, row)
        )
        for row in sampled
    ] + [{**lines[0], "code_departement": "976"}]
    late_lines = [
        {**row, **rng.choice(_EXTRA_LINE_OVERRIDES)} for row in rng.sample(lines, 150)
    ]
    start = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    # The feed restarts its numbering, so its src_order values collide with those of the files.
    feed = [
        {**row, "published_at": start + dt.timedelta(hours=rng.randrange(9000))}
        for row in _assign_src_order(rng, _lines(rng, 400) + late_lines)
    ]
    levels = [
        ("92", "Département"),
        ("6", "Département"),
        ("011", "Région"),
        ("91043", None),
    ]
    indicators = [
        {"id": code, "niveau": "Commune", "revenu": income} for code, income in _INCOMES
    ]
    indicators += [
        {"id": code, "niveau": level, "revenu": 2e4} for code, level in levels
    ]
    editions = [
        {
            "id": code,
            "annee": rng.randrange(2022, 2027),
            "revenu": rng.choice([income, None, 9e3]),
        }
        for code, income in _INCOMES * 4
    ]
    mergers = [
        ("91043", "91044", 2020),
        ("91044", "91045", 2019),
        ("91045", "75108", 2021),
        ("91043", "91099", 2019),
        ("91044", "91046", 2019),
        ("91042", "91042", 2024),
        ("2A004", "97101", 2020),
        ("97101", "13201", 2020),
        ("13201", "97101", 2020),
    ]
    return {
        "mutation_lines": _assign_src_order(rng, lines),
        "reissued_lines": _assign_src_order(rng, reissued),
        "mutation_feed": feed + rng.sample(feed, 100),
        "mutation_file_lines": _make_transaction_files(rng),
        "territory_indicators": [
            {
                **row,
                "src_order": n,
                "nom": rng.choice([None, "Évry"]),
                "population": n - 2,
            }
            for n, row in enumerate(indicators)
        ],
        "indicator_file_lines": _make_indicator_file(),
        "income_editions": _assign_src_order(rng, editions),
        "commune_geography": [
            {
                "code_commune": c,
                "code_epci": e,
                "code_departement": c[:2],
                "code_region": "11",
            }
            for c, e in [
                ("92007", "200"),
                ("06088", None),
                ("75108", "200"),
                ("91042", "201"),
            ]
        ],
        "commune_mergers": [
            {"code_avant": old, "code_apres": new, "date_effet": dt.date(year, 1, 1)}
            for old, new, year in mergers * 2
        ],
        "sale_reviews": [
            {"review_id": n, "src_order": n // 2 or None, "verdict": verdict}
            for n, verdict in enumerate(
                ["market", "GIFT ", "unsure", None, "derelict"] * 400
            )
        ],
    }


def make_header_only_tables():
    """Generate input containing only one transaction file header and one indicator file header."""
    return {
        "mutation_file_lines": _make_archive_rows(
            ["|".join(schemas.TRANSACTION_HEADERS)], "sales_2025.txt"
        ),
        "indicator_file_lines": _make_archive_rows(
            [";".join(schemas.INDICATOR_HEADERS)]
        ),
    }


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` and return the directory path."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = [
            (col, _ARROW_TYPES[dtype])
            for col, dtype in schemas.parse_schema(schema).items()
        ]
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _lines(rng, n_sales):
    rows = []
    for _ in range(n_sales):
        (department, commune), year = rng.choice(_LOCATION_CODES), rng.choice(
            [2022, 2024, 2025, 2025]
        )
        sale = {
            "annee": year,
            "date_mutation": f"{rng.choice([1, 2, 15]):02}/{rng.randint(1, 12):02}/{year}",
            "no_disposition": "000001",
            "nature_mutation": "Vente",
            "valeur_fonciere": f"{rng.choice([25, 750, *range(100, 300, 5)])}000,00",
            "no_voie": "1",
            "voie": rng.choice(["RUE BASSE", "RUE HAUTE"]),
            "commune": f"COMMUNE {commune}",
            "code_departement": department,
            "code_commune_dvf": commune,
            "type_local": rng.choice(["Appartement", "Maison"]),
            "surface_reelle_bati": rng.choice(["50", "50", "100", "73"]),
            "nombre_pieces_principales": str(rng.randint(1, 6)),
            "no_lot": "1",
        }
        sale = _inject_dirty_values(rng, sale)
        for overrides in [
            {},
            *rng.choices(_EXTRA_LINE_OVERRIDES, k=rng.choice([0, 0, 1, 3])),
        ]:
            parcel = {
                "parcelle": str(rng.randrange(150)),
                "nature_culture": rng.choice(["S", "T", None]),
                "surface_terrain": rng.choice(["500", "500", "1200,5", "0", None]),
            }
            rows.append(
                _inject_dirty_values(rng, {**sale, **parcel, **overrides}, chance=0.005)
            )
    return rows


def _inject_dirty_values(rng, row, chance=0.03):
    overrides = {
        name: rng.choice(values)
        for name, values in _DIRTY_VALUES.items()
        if rng.random() < chance
    }
    return {**row, **overrides}


def _assign_src_order(rng, rows):
    src_orders = rng.sample(range(-100, 3 * len(rows)), len(rows))
    return [{**row, "src_order": src_order} for row, src_order in zip(rows, src_orders)]


def _make_archive_rows(raw_lines, file_name=None):
    return [
        {"file_name": file_name, "line_no": 10 * n - 30, "raw_line": raw_line}
        for n, raw_line in reversed(list(enumerate(raw_lines)))
    ]


def _make_transaction_files(rng):
    def format_field(value):
        if value is None:
            return rng.choice(["", "NA", '"null"', '""', "#N/A N/A"])
        should_quote = "|" in value or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    required = list(schemas.TRANSACTION_HEADERS)
    headers_by_file = {
        "b 2025 [1].txt": required,
        "a=20251%20.txt": ["Note|s", *reversed(required), "Commune"],
        "_2024/é.txt": rng.sample(required, len(required)),
        "no_year.txt": required,
        "refused_2023.txt": required[2:],
    }
    rows = _make_archive_rows(
        ["|".join(required)], "bare_2023.txt"
    ) + _make_archive_rows(["", "x|y"], "blank_2023.txt")
    for file_name, headers in headers_by_file.items():
        raw_lines = ["\ufeff" + "|".join(map(format_field, headers))]
        for line in _lines(rng, 350):
            fields = [
                format_field(line.pop(schemas.TRANSACTION_HEADERS.get(h), "x"))
                for h in headers
            ]
            malformed = [
                fields[:-3],
                fields + ["surplus", ""],
                [" \t"],
                [""],
                [""] * len(headers),
            ]
            raw_lines.append(
                "|".join(rng.choice(malformed) if rng.random() < 0.05 else fields)
            )
        rows += _make_archive_rows(raw_lines + ["|".join(headers)], file_name)
    return rows


def _make_indicator_file():
    income_header = "Revenu médian (Insee FiLoSoFi 2021)"
    level_header = "Niveau géographique"
    return _make_archive_rows(
        [
            f'\ufeff"ID";"a;b";{income_header};{level_header};NOM;NOM',
            '92007;; 2.5e4 ;Commune;"Saint;Denis";ignored',
            "06088;;21450,5;Commune;Nice",
            "75056;;31000;Commune",
            "75108;;secret;Commune;NA;;;surplus",
            "",
            "91042;;21000;Commune;Évry",
            "2A004;;inf;Commune; Ajaccio ",
            "NULL;;1;Commune;Nowhere",
            "11;;12d;Région;Capitale",
        ]
    )
