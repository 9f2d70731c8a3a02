"""Small synthetic input tables for the tests. All chat turns, names and corrupted lines are fictional.

Values are sampled from short lists of edge cases to produce many ties, duplicates, nulls and hot keys.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom import schemas
from feedloom.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(schemas.FEED_COLUMNS)
LONG_TEXT = "Längé " * 60

NAMES = [
    *(
        "Orla",
        "orla",
        "Orlb",
        "Orl",
        "Orlaa",
        "Olra",
        "Orla - 4K (rural)",
        " Orla\t\x0b(2) ",
        "Orla X",
        "😀rla",
    ),
    *(
        "￮rla",
        "Örla",
        "a",
        "b",
        "12/3",
        "",
        "  ",
        'say "hi", then',
        "a~b",
        "back\\slash\\",
        '"',
        "#1",
        "NULL",
    ),
    *(LONG_TEXT + "end", LONG_TEXT + "and", "x" + LONG_TEXT + "end"),
]
URLS = [
    "http://a.example",
    "https://a.example/x,y",
    "HTTPS://a.example",
    "https://a b",
    "http://a\x0b",
    "ftp://a",
    "",
]
CUSTOMERS = ["500"] * 6 + [
    "7",
    "007",
    "7 ",
    "8",
    "9",
    "-3",
    "700000000001",
    "unknown",
    "",
]
STATES = ["AX", "AX", "AX", "BX", "CX", "DX", "ax", " AX", ""]
VALID_DATES = (
    ["2019-10-01"] * 4
    + ["2019-10-02"] * 3
    + ["2019-09-28", "2018-12-31", "2019-01-01", "2019-03-09", "1500-03-01"]
)
INVALID_DATES = [
    "2019-02-29",
    "2019-1-1",
    " 2019-10-01",
    "2019-10-01T00",
    "2019",
    "0000-01-01",
    "",
    " ",
]
BAD_IDS = [
    "",
    " ",
    "\t",
    "+1",
    "-0",
    "01",
    " 1",
    "1.0",
    "1e1",
    "٣",
    "2147483648",
    "-2147483648",
    "x",
]
WORDS = [
    *["claim"] * 14,
    *["card", "lost", "the", "invoice"] * 5,
    *(
        "clam",
        "claims",
        "Claim",
        "clai😀",
        "claim!",
        "¿CLAIM?",
        "cord",
        "cart",
        "The",
        "don't",
        "it's",
        "a b",
    ),
    *(
        "ΟΔΟΣ",
        "İl",
        "é",
        "...",
        "￮",
        "😀",
        "back\\",
        "${x}",
        '"quoted"',
        "",
        "",
        "null",
    ),
]
STOPWORDS = ["the", "the", "don't", "The ", "Lost", "back\\", "${x}", "unused"]
BOUNDARY_OFFSETS_SECONDS = [
    0,
    49.999999,
    50,
    600,
    600.000001,
    900,
    1800,
    1800.000001,
    3600.000001,
    7200,
    86399.999999,
]


def write_tables(folder: Path, parts: int = 1, **rows: list[tuple]) -> str:
    """Write each input table as a directory of `parts` Parquet files. Tables omitted from `rows` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            table = pa.Table.from_pylist(records[part::parts], to_arrow_schema(schema))
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "insurance_feed1": _random_feed(rng),
        "insurance_feed2": _random_feed(rng),
        "insurance_records": _records(rng),
        "master_lines": list(enumerate(_master(rng), start=-5)),
        "chat_lines": [
            (3 * index - 100, _random_timestamp(rng), _random_chat_line(rng))
            for index in range(700)
        ],
        "chat_topic": _random_topic_records(rng),
        "chat_intents": [
            (3 * index - 100, rng.choice(["claim", "card", None]))
            for index in range(0, 800, 3)
        ],
        "stopwords": [(word,) for word in STOPWORDS],
        "stopword_edits": [
            (
                index,
                _random_timestamp(rng),
                rng.choice(["the", "claim", "card", ""]),
                rng.random() < 0.5,
            )
            for index in range(60)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        [
            datetime(1969, 12, 31, 23, 30),
            *(datetime(2019, 10, day) for day in (1, 6, 7, 8, 11, 14)),
        ]
    )
    return day + timedelta(seconds=rng.choice(BOUNDARY_OFFSETS_SECONDS))


def _random_record_fields(rng: random.Random) -> list[str]:
    if rng.random() < 0.3:
        return [
            "1",
            "1",
            rng.choice(VALID_DATES),
            "AX",
            "PORTAL",
            "Orla",
            URLS[0],
            "500",
            "Single",
            "No",
        ]
    ids = [rng.choice(["1", "1", "2", "3"]), str(rng.randint(1, 4))]
    field_choices = [
        STATES,
        ["PORTAL", "BROKER", ""],
        NAMES,
        URLS,
        CUSTOMERS,
        ["Single", " ", ""],
        ["Yes", ""],
    ]
    return [
        *ids,
        rng.choice(VALID_DATES),
        *(rng.choice(values) for values in field_choices),
    ]


def _random_feed_line(rng: random.Random, first_line: str) -> str:
    if rng.random() < 0.12:
        return rng.choice(
            [
                "",
                " \t",
                " ",
                first_line,
                HEADER,
                "END OF BLOCK",
                ",,,,,,,,,",
                '"",,"",,,,,,,""',
            ]
        )
    fields = _random_record_fields(rng)
    if rng.random() < 0.25:
        fields[:3] = (
            rng.choice(BAD_IDS),
            rng.choice(BAD_IDS[:4]),
            rng.choice(INVALID_DATES + VALID_DATES[:2]),
        )
    quoted = [
        '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        for field in fields
    ]
    return rng.choice(";|\t" + "," * 60).join(
        [*quoted, "extra", "more"][: rng.choice([3, 9, 11, 12] + [10] * 20)]
    )


def _random_feed(rng: random.Random) -> list[tuple]:
    columns = schemas.FEED_COLUMNS
    first_lines = [
        *[HEADER] * 3,
        " , ".join(columns).upper(),
        ",".join(reversed(columns)),
        ",".join(["", "custnum", *columns]),
        ",".join(columns[:9]),
        ",".join(_random_record_fields(rng)),
        "",
    ]
    delivery_times = [
        datetime(2019, 10, 2),
        datetime(2019, 10, 3, 23, 59, 59, 999999),
        datetime(2019, 10, 4),
    ]
    file_ids = [
        *range(len(first_lines)),
        *rng.choices([1] * 4 + list(range(1, len(first_lines))), k=400),
    ]
    return [
        (
            2 * index - 50,
            f"part {file_id}/day=1%.csv",
            rng.choice(delivery_times),
            (
                first_lines[file_id]
                if index == file_id
                else _random_feed_line(rng, first_lines[file_id])
            ),
        )
        for index, file_id in enumerate(file_ids)
    ]


def _records(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        issuer, issuer2, day, *text_fields = _random_record_fields(rng)
        row = [int(issuer), int(issuer2), date.fromisoformat(day), *text_fields]
        rows.append([None if rng.random() < 0.05 else value for value in row])
    issuer_chain = rng.sample(range(-30, 200, 3), 40)
    edges = [
        *zip(issuer_chain, issuer_chain[1:]),
        (2147483647, -2147483648),
        (900, None),
        (None, 901),
        (902, 902),
    ]
    control_char_names = ["two\nlines", "return\r", "\r\n", "nul\0"]
    for edge in edges:
        custnum = rng.choice(
            ["8", " 8\t", "C-008", "c8", "0500", "000", "C-", "-8", "C-404"]
        )
        rows.append(
            [
                *edge,
                None,
                "BX",
                None,
                rng.choice(control_char_names),
                None,
                custnum,
                None,
                None,
            ]
        )
    return [(index - 7, *row, _random_timestamp(rng)) for index, row in enumerate(rows)]


def _master(rng: random.Random) -> list[str]:
    ages = ["41", "7", "-1", "forty", "", "2147483647"]
    professions = ["Pilot", "pilot", "Pilot ", "", '"Cook, head"']
    customers = [
        ",".join(
            [custid, *map(rng.choice, [["Ada", ""], ["Bel", ""], ages, professions])]
        )
        for custid in [*CUSTOMERS[3:], *CUSTOMERS[6:], "no records"]
        if custid != "unknown"
    ]
    states = ["AX,Axland", "AX,Axland", "BX,Axland", "BX,Bexia", "CX,", ",Nowhere"]
    lines = [*customers, *states, "", " ", "x", "a,b,c", ","]
    return rng.sample(lines, len(lines))


def _random_chat_line(rng: random.Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(
            ["", " ", "~~~", " ~", "7~hi", "7~a~b~c", "~hi~c", "7~hi~", "7~~c", " ~ ~ "]
        )
    sender = rng.choice(
        [*CUSTOMERS, "+8", "9223372036854775807", "9223372036854775808"]
    )
    chat = rng.choice([" ", " ", " ", "\t", "\x0b", "\f"]).join(
        rng.choices(WORDS, k=rng.randint(1, 7))
    )
    return f"{sender}~{chat}~{rng.choice(['c'] * 8 + ['a'] * 4 + ['c~~', 'C', 'c '])}"


def _random_topic_records(rng: random.Random) -> list[tuple]:
    records = [
        (
            2**33 * partition + offset,
            partition,
            _random_timestamp(rng),
            rng.choice(["hot"] * 4 + ["a", "b", "", None]),
            value,
        )
        for partition, count in enumerate([300, 60, 1])
        for offset in rng.sample(range(5, 400), count)
        for value in [None if rng.random() < 0.03 else _random_chat_line(rng)]
    ]
    return records + rng.choices(records, k=60) + records[:1] * 100
