"""Generate a small edge-case test dataset. All rows, including the corrupt ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2021, 1, 5)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_QUOTE_COLUMN_TYPES = {
    "quote_id": _LONG,
    "broker_id": _LONG,
    "product": _TEXT,
    "quoted_at": _TIME,
    "updated_at": _TIME,
    "cover_start": pa.date32(),
    "premium": pa.decimal128(12, 2),
    "vehicle": pa.struct({"body": _TEXT, "built": pa.int32(), "worth": _DOUBLE}),
    "drivers": pa.list_(pa.struct({"age": pa.int32(), "claims": pa.int32()})),
    "addons": pa.list_(_TEXT),
    "remarks": _TEXT,
    "receipt": pa.binary(),
    "purchased": pa.bool_(),
}
TABLE_SCHEMAS = {
    "scenario_pnl": {
        "jobid": _TEXT,
        "scenarioid": _LONG,
        "migration_pl": _DOUBLE,
        "default_pl": _DOUBLE,
    },
    "pnl_lines": {
        "file_name": _TEXT,
        "drop_date": pa.date32(),
        "line_no": _LONG,
        "line_text": _TEXT,
    },
    "risk_runs": {
        "jobid": _TEXT,
        "book_id": _LONG,
        "run_date": pa.date32(),
        "submitted_at": _TIME,
        "rerun_of": _TEXT,
        "planned_scenarios": _LONG,
    },
    "risk_books": {
        "book_id": _LONG,
        "parent_book_id": _LONG,
        "book_name": _TEXT,
        "desk": _TEXT,
        "loss_limit": _DOUBLE,
    },
    "scenario_factors": {
        "scenarioid": _LONG,
        "credit_shock": _DOUBLE,
        "rate_shock": _DOUBLE,
        "equity_shock": _DOUBLE,
    },
    "txn_files": {"file_path": _TEXT, "landed_at": _TIME, "csv_text": _TEXT},
    "txn_requests": {"request_id": _LONG, "file_path": _TEXT, "requested_at": _TIME},
    "policy_quotes": _QUOTE_COLUMN_TYPES,
    "policy_quotes_mirror": _QUOTE_COLUMN_TYPES,
    "feed_messages": {
        "message_id": _LONG,
        "sub_name": _TEXT,
        "published_at": _TIME,
        "event_at": _TIME,
        "publisher": _TEXT,
        "payload": pa.binary(),
    },
}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "A",
        "a",
        "é",
        "e\u0301",
        "🚗",
        "\uffee",
        "\ufeffmarked",
        "\t",
    ),
    *(
        '"',
        '""',
        '"quoted"',
        'mid"dle',
        "a,b",
        "back\\slash",
        'escaped\\"',
        "ends\\",
        "#hash",
    ),
    *(
        "two\nlines",
        "crlf\r\ninside",
        "lone\rreturn",
        "nul\0byte",
        "null",
        "NaN",
        "\\N",
        "\u2028",
    ),
]
VALID_INTEGERS = ["1", "+2", "-0", "007", " 3 ", "", " ", "9007199254740993"]
VALID_AMOUNTS = [
    *VALID_INTEGERS[:-1],
    "1.",
    ".5",
    "-.5e1",
    "1E+3",
    "1e-400",
    "-0.0",
    "12.25",
]
INVALID_NUMBERS = [
    *(
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1.5d",
        "1f",
        "1e999",
        "0x10",
        "1_000",
        "１２",
        "−7",
    ),
    *("\t1", "1\t", "1 2", "+", ".", "1e", "--1", "1\u00a0", "1\u2028", "1\0", "1L"),
]
INVALID_INTEGERS = [*INVALID_NUMBERS, "12.5", "1.", "1e2", "9223372036854775808"]
EDGE_CASE_FILE_NAMES = [
    "_hidden.csv",
    ".dot",
    "a b+c%41.csv",
    "a:b*[x]{y}?.csv",
    "../up.csv",
    "",
    "é" * 200,
]
HEADER = "txn_id,account_id,booked_at,amount,currency,memo"


def write_table(folder: Path, name: str, rows: list[tuple]) -> str:
    """Write `rows` as a Parquet table in `folder` and return the folder path."""
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all ten tables to `folder` and return the folder path."""
    rng = random.Random(seed)
    files = _generate_transaction_files(rng)
    quotes = [_generate_quote(rng, quote_id) for quote_id in range(80)]
    paths = [path for path, _, _ in files]
    requested_paths = [
        *paths,
        *paths[:3],
        None,
        "in/*.csv",
        "IN/F0.CSV",
        "in",
        "in/./f0.csv",
        "in//f0.csv",
    ]
    shocks = [None, NAN, INF, *(rng.gauss(0, 1) for _ in range(60))]
    tables = {
        "scenario_pnl": _generate_pnl_results(rng),
        "pnl_lines": _generate_pnl_lines(rng),
        "risk_runs": _generate_risk_runs(rng),
        "risk_books": _books(rng),
        "scenario_factors": [
            (scenario_id, *rng.choices(shocks, k=3)) for scenario_id in range(-3, 900)
        ],
        "txn_files": files,
        "txn_requests": [
            (request_id, path, START_TIME)
            for request_id, path in enumerate(requested_paths)
        ],
        "policy_quotes": quotes[5:] + rng.choices(quotes[5:], k=10) + [quotes[9]] * 40,
        "policy_quotes_mirror": _generate_mirror_quotes(rng, quotes[:-5]),
        "feed_messages": _generate_deliveries(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)
    return str(folder)


def _generate_pnl_results(rng: random.Random) -> list[tuple]:
    job_ids = [None, *EDGE_CASE_STRINGS, *(f"job_{index}" for index in range(12))]
    scenario_ids = [None, -(2**40), -4097, 4095, 4096, 2**30, 2**47 + 1, *range(-2, 12)]
    amounts = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        5e-324,
        0.1,
        -5.0,
        1000.0,
        12.25,
        -250.5,
    ]
    rows = [
        (rng.choice(job_ids), rng.choice(scenario_ids), *rng.choices(amounts, k=2))
        for _ in range(900)
    ]
    for scenario_id in range(2600):
        rows.append(
            (
                "job_large",
                scenario_id,
                round(rng.gauss(0, 500), 2),
                rng.choice([0.0, -9.0]),
            )
        )
        rows.append(("job_zeros", scenario_id * 3, 0.0, rng.choice([0.0, -0.0])))
        rows.append(("job_narrow", scenario_id, 1e6 + rng.randrange(300) / 100, 0.0))
    for index in range(12):
        migration_pl, default_pl = round(rng.gauss(0, 1e6), 2), -round(rng.random(), 2)
        rows += [
            (f"job_flat_{index}", scenario_id, migration_pl, default_pl)
            for scenario_id in range(40 + 7 * index)
        ]
    return rows + rng.choices(rows, k=200) + [(None, None, None, None)] * 2


def _generate_pnl_lines(rng: random.Random) -> list[tuple]:
    def generate_valid_line() -> str:
        job_id = rng.choice(
            ["job_1", "job_2", "job_new", "", " ", "é", "\t", 'mid"dle', "a\\"]
        )
        return ",".join(
            [job_id, rng.choice(VALID_INTEGERS), *rng.choices(VALID_AMOUNTS, k=2)]
        )

    edge_case_lines = [
        *(
            "",
            "  ",
            "\t",
            "\0",
            "job_3",
            "job_3,1",
            ",,,",
            "job_3,1,2,3,",
            "job_3,1,2,3,x,y",
        ),
        *(
            '"a,b",1,2,3',
            '"a""b",1,2,3',
            '"",1,"",3',
            '"a"," 1 ","2","3"',
            '"""",1,2,3',
        ),
        *(
            '"a,1,2,3',
            '"a"x,1,2,3',
            '"a" ,1,2,3',
            ' "a",1,2,3',
            'a,1,2,"3',
            '"a\\",1,2,3',
        ),
        *("\ufeffjob_1,1,2,3", "#job,1,2,3", "\0job,1,2,3"),
    ]
    duplicate_lines = [generate_valid_line() for _ in range(6)]
    file_contents = [
        *([line, generate_valid_line()] for line in edge_case_lines),
        *([generate_valid_line(), f"job_4,{value},1,2"] for value in INVALID_INTEGERS),
        *(
            [rng.choice([f"job_4,1,{value},2", f"job_4,1,2,{value}"])]
            for value in INVALID_NUMBERS
        ),
        *([generate_valid_line() for _ in range(25)] for _ in range(12)),
        *(
            duplicate_lines,
            duplicate_lines,
            duplicate_lines,
            duplicate_lines[::-1],
            duplicate_lines[::-1],
            ["", ""],
        ),
    ]
    file_names = [
        *EDGE_CASE_FILE_NAMES,
        "f-00000-of-00002",
        *(f"f{index}.csv" for index in range(20)),
    ]
    file_keys = rng.sample(
        [(name, day) for name in file_names for day in range(5, 11)], len(file_contents)
    )
    rows = []
    for (name, day), lines in zip(file_keys, file_contents):
        first_line_no, step = rng.choice([(1, 1), (-5, 3), (4090, 2), (0, 2**44)])
        for index, line in enumerate(lines):
            rows.append((name, date(2021, 1, day), first_line_no + index * step, line))
    return rows


def _generate_risk_runs(rng: random.Random) -> list[tuple]:
    rerun_links = {f"job_{index}": f"job_{index - 1}" for index in range(1, 40)}
    rerun_links |= {
        "a": "A",
        "A": "é",
        "é": "a",
        "🚗": "a",
        "": "",
        " ": None,
        "null": "job_large",
    }
    rerun_links |= {
        "job_large": None,
        "job_zeros": None,
        "job_narrow": None,
        "a,b": None,
        '"': " ",
    }
    run_dates = {"job_large": date(2021, 1, 1), "job_zeros": date(2021, 1, 3)}
    return [
        (
            job_id,
            rng.choice([None, 999, *range(12)]),
            run_dates.get(
                job_id, rng.choice([None, date(2021, 1, 1), date(2021, 1, 2)])
            ),
            START_TIME + timedelta(hours=rng.randrange(3)),
            rerun_of,
            rng.choice([None, -1, 0, 1, 10, 12, 13, 2**63 - 1]),
        )
        for job_id, rerun_of in rerun_links.items()
    ]


def _books(rng: random.Random) -> list[tuple]:
    parents = {
        0: None,
        1: 0,
        2: 1,
        3: 999,
        4: 4,
        5: 4,
        6: 7,
        7: 8,
        8: 6,
        9: 8,
        10: 9,
        11: 40,
    }
    parents |= {book_id: book_id - 1 for book_id in range(21, 41)} | {20: 2}
    desks = [None, "", "rates", "Rates", "rates "]
    limits = [None, NAN, INF, 0.0, -1.0, 5.0, 250.5]
    return [
        (book_id, parent_id, "book", rng.choice(desks), rng.choice(limits))
        for book_id, parent_id in parents.items()
    ]


def _generate_transaction_files(rng: random.Random) -> list[tuple]:
    timestamps = [f"2021-01-{day:02} 23:59:59" for day in (1, 2, 7, 8, 9, 20)]
    column_values = {
        "txn_id": ["", " ", "t", *(f"T{index}" for index in range(60))],
        "account_id": ["", "AC1", "AC1", "ac1", "AC2 "],
        "booked_at": [
            *timestamps * 6,
            *("2021-03-14 02:30:00", "2020-02-29 00:00:00", "1500-01-01 00:00:00", ""),
            *(
                "2021-02-29 00:00:00",
                "2021-01-01 24:00:00",
                "2021-01-01 23:59:60",
                "2021-01-01",
            ),
            *("2021-1-1 00:00:00", " 2021-01-01 00:00:00", "2021-01-01T00:00:00"),
            *("0000-01-01 00:00:00", "2021-01-01 00:00:00\n"),
        ],
        "amount": [
            *("1", "1.0", "+1.00", " -2.5 ", "999999999999.99") * 5,
            *("", "1.", ".5", "1.234", "1e2", "1000000000000", "1,5", "1\n", "\t1"),
        ],
        "currency": ["", "GBP", "gbp"],
    }

    def format_field(text: str) -> str:
        needs_quoting = text.startswith('"') or any(char in text for char in ",\r\n")
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quoting or rng.random() < 0.2
            else text
        )

    def generate_csv(header: str) -> str:
        lines = [",".join(map(format_field, header.split(",")))]
        for _ in range(40):
            record = [
                rng.choice(column_values.get(name, EDGE_CASE_STRINGS))
                for name in header.split(",")
            ]
            record = rng.choice(
                [record] * 8 + [record[:3], [*record, "x", ""], [], [""], [" "]]
            )
            lines.append(",".join(map(format_field, record)))
        line_ending = rng.choice(["\n", "\r\n"])
        prefix = rng.choice(["", "\ufeff", line_ending, "\ufeff" + line_ending])
        return prefix + line_ending.join(lines) + rng.choice(["", line_ending])

    headers = [
        *[HEADER] * 6,
        ",".join(reversed(HEADER.split(","))),
        *(f"{HEADER},amount", f"{HEADER},,é,Z,Z", f"{HEADER},Memo, memo"),
        *("txn_id,account_id,booked_at,amount", "memo"),
    ]
    file_contents = [
        *map(generate_csv, headers),
        "",
        "\ufeff",
        "\n\r\n",
        HEADER,
        f"{HEADER}\n\n",
        '""\n',
    ]
    paths = [
        *EDGE_CASE_FILE_NAMES,
        *(f"in/f{index}.csv" for index in range(len(file_contents))),
    ]
    return [
        (path, START_TIME + timedelta(days=rng.choice([0, 5])), content)
        for path, content in zip(paths, file_contents)
    ]


def _generate_quote(rng: random.Random, quote_id: int) -> tuple:
    quoted_at = START_TIME + timedelta(
        days=rng.randrange(9), microseconds=rng.randrange(10**6)
    )
    drivers = [None, {}, {"age": 30, "claims": 1}, {"age": -1, "claims": -2}]
    worth = rng.choice([None, NAN, INF, -0.0, 0.1, 9000.0])
    return (
        quote_id,
        rng.choice([None, 1, 2]),
        rng.choice([None, "", "car", "Car", "car "]),
        quoted_at,
        rng.choice(
            [None, quoted_at, quoted_at + timedelta(microseconds=1), START_TIME]
        ),
        rng.choice([None, date(2021, 2, 1), date(1582, 10, 10), date(9999, 12, 31)]),
        rng.choice(
            [None, *map(Decimal, ["-1.50", "999.99", "1000.00", "9999999999.99"])]
        ),
        rng.choice([None, {}, {"body": "coupé", "built": 2020, "worth": worth}]),
        rng.choice([None, [], rng.choices(drivers, k=2), rng.choices(drivers, k=200)]),
        rng.choice([None, [], [None], ["legal", "legal", ""]]),
        rng.choice([None, *EDGE_CASE_STRINGS]),
        rng.choice([None, b"", b"\0\xff", bytes(range(256))]),
        rng.choice([None, True, False]),
    )


def _generate_mirror_quotes(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    rows = [
        tuple(
            replacement if rng.random() < 0.15 else original
            for original, replacement in zip(quote, _generate_quote(rng, quote[0]))
        )
        for quote in quotes
    ]
    return rows + rng.choices(rows, k=10)


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    def generate_pnl_payload() -> bytes:
        job_id = rng.choice(["job_1", "job_2", "job_large", "unknown", "", "é"])
        amounts = rng.choices(VALID_AMOUNTS * 8 + INVALID_NUMBERS, k=2)
        line = ",".join([job_id, rng.choice(VALID_INTEGERS), *amounts]).encode()
        return rng.choice(
            [line] * 12 + [b"", b"job_1,1", b"\xe9" + line, b"\xed\xa0\x80,1,2,3"]
        )

    def generate_quote_payload() -> bytes:
        quote_id = rng.choice(
            ["1", "2"] * 9 + ['"1"', "1.0", "1e0", "null", "[1]", str(2**63)]
        )
        valid_kinds = ['"requested"', '"priced"', '"declined"']
        kind = rng.choice(valid_kinds * 4 + ['"Priced"', "null", "1"])
        text = f'{{"quote_id": {quote_id},\n"kind":{kind},"client":{{"kind":"priced","quote_id":2}}}}'
        malformed_payloads = [
            text[:-1],
            f"{text}x",
            f"[{text}]",
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        payload = rng.choice(
            [text] * 20 + [f" {text} ", "", "7", *malformed_payloads]
        ).encode()
        return rng.choice([payload] * 20 + [payload.replace(b"client", b"\xff")])

    def generate_timestamp() -> datetime:
        base_time = rng.choice(
            [START_TIME, START_TIME + timedelta(days=4), datetime(2021, 3, 14, 2)]
        )
        minutes = rng.choice([-10, -5, 0, 10, 20, 50, 60, 120])
        return base_time + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1, -1])
        )

    payload_factories = {
        "pnl_results": generate_pnl_payload,
        "quote_events": generate_quote_payload,
        "PNL_results": lambda: rng.choice(
            [b"", b"\\x41", b"\xc0\x80", bytes(range(256))]
        ),
    }
    rows = []
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    for message_index in range(600):
        subscription = rng.choice(list(payload_factories))
        event_at = rng.choice(
            [
                None,
                generate_timestamp(),
                generate_timestamp(),
                generate_timestamp(),
                before_epoch,
            ]
        )
        publisher = rng.choice(
            [None, "", "a", "A", *(f"p{index}" for index in range(20))]
        )
        rows.append(
            (
                message_index - 5,
                subscription,
                generate_timestamp(),
                event_at,
                publisher,
                payload_factories[subscription](),
            )
        )
    return rows + rng.choices(rows, k=80) + [rows[0]] * 50
