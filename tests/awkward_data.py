"""A small edge-case dataset covering boundary values, ties, hot keys and malformed records.

All data is synthetic, including the corrupted text.
"""

import random
from pathlib import Path

from flowgauge.schema import FEATURES, HEADERS
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    csv_line,
    make_flow,
    payload,
    write_table,
)

SECONDS_PER_DAY = 86_400
# The last two sort differently by code point and by UTF-16 code unit.
OTHER_ADDRESSES = [
    None,
    "",
    f" {TRACKED_ADDRESS}",
    "fe80::a",
    "FE80::A",
    "b",
    "Ａ",
    "\U0001f310",
]
LABELS = ["VPN", "Tor", "VPN", "Direct", "Non-Tor", "Direct", "vpn", "Tor ", "", None]
TYPES = [
    "P2P",
    "P2P",
    "P2P",
    "Web",
    "Mail",
    "p2p",
    'Video, "live"',
    "Web\\Proxy",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    *(" 6 ", "+8", "002", "50E-1", ".5", "7.", "-3", "-0", "4.2E39", "-1e39"),
    *(
        None,
        "",
        "  ",
        "NaN",
        "nan",
        "+NaN",
        "Infinity",
        "-inf",
        " +INF ",
        "n/a",
        "12,5",
    ),
    *("1d", "2f", "0x1p3", "1_000", "\t4", "5\n", "1 2", "1e", "-", ".", "٣"),
]
EDGE_CASE_TIMES = [
    *(None, "", "0", "-1", "NaN", "23/02/2016 10:00", "1456185600000", "1.4562e9"),
    *(
        "4102444799.5",
        "4102444800",
        " 1456185600",
        "1456185599.9",
        "1456272000",
        "1456272000.1",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "30/02/2016",
        "29/02/2015",
        "29/2/2016",
        " 23/02/2016",
        "23/02/2016\n",
        "23/02/16",
    ),
    *(
        "2016-02-23",
        "23/02/2016 00:00",
        "1/1/0000",
        "1/1/0001",
        "10/10/1582",
        "31/12/9999",
    ),
    *("0/1/2016", "1/13/2016", "1/1/1970", "31/12/1969", "٢/1/2016"),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        "heartbeat",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"Src IP":"b"}]',
        "{}",
        " {\n} ",
    ),
    *(
        '{"Src IP":"b"} x',
        '{"Src IP":"b"}{"Src IP":"c"}',
        '{"Src IP":"b"},{"Src IP":"c"}',
    ),
    *(
        '{"Src IP":"b"}]}',
        "{'Src IP':'b'}",
        '{"Src IP":"b",}',
        '{"Src IP":"b","x":NaN}',
    ),
    *(
        '{"Src IP":"b","x":01}',
        '{"Src IP":"b\\q,"x":1}',
        '{"Src IP":"b\tc"}',
        '{"Src IP":"b',
    ),
    '{"Src IP":"first","Src IP":"last","Total Fwd Packet":"1","Total Fwd Packet":2}',
    '{"Src\\u0020IP":"10.152.152.1\\u0031","Total Fwd Packet":9,"Flow Bytes\\/s":1.5}',
    '{"src ip":"b","Sensor":{"Src IP":"10.152.152.11","a":1,"a":2},"Tags":[1],"On":true,"":0}',
    '{"Src IP":17,"Dst IP":true,"Label2":[1,"x"],"Total Fwd Packet":[3],"Timestamp":{"s":1}}',
    '{"Src IP":"10.152.152.11","Total Fwd Packet":false,"_seal":1,"damaged":"s","Note":"\\"}"}',
]


def _generate_address(rng: random.Random) -> str | None:
    return TRACKED_ADDRESS if rng.random() < 0.4 else rng.choice(OTHER_ADDRESSES)


def _generate_flow(rng: random.Random, epoch: float) -> dict:
    label1 = rng.choice(LABELS)
    features = {name: str(rng.randrange(50)) for name in FEATURES[:8]}
    features["flow_duration"] = str(rng.randrange(60) + 30 * (label1 in ("VPN", "Tor")))
    features["total_fwd_packet"] = str(int(rng.paretovariate(1.1)))
    features["idle_mean"] = "0.1"
    if rng.random() < 0.3:
        edge_case_number = rng.choice(EDGE_CASE_NUMBERS)
        features[rng.choice(["total_fwd_packet", "flow_bytes_s", "idle_min"])] = (
            edge_case_number
        )
    return make_flow(
        src_ip=_generate_address(rng),
        dst_ip=_generate_address(rng),
        flow_time=rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.15 else str(epoch),
        label1=label1,
        label2=rng.choice(TYPES),
        **features,
    )


def _generate_flows(rng: random.Random) -> list[tuple]:
    def generate_epoch() -> float:
        day = rng.choice([-400, -70, -2, -1, -1, -1, 0])
        return (
            BASE_EPOCH
            + day * SECONDS_PER_DAY
            + rng.randrange(8) * 1_800
            + rng.choice([0, 0, 0.25, 0.5])
        )

    records = [_generate_flow(rng, generate_epoch()) for _ in range(600)]
    records += records[:10] + [records[10]] * 40
    ids = rng.sample(range(-1_000, 10**12, 997), len(records))
    return [(flow_id, *record.values()) for flow_id, record in zip(ids, records)]


def _with_json_numbers(record: dict) -> dict:
    def parse_if_numeric(text: str | None):
        is_numeric = text and text.isascii() and text.replace(".", "", 1).isdigit()
        return float(text) if is_numeric else text

    return record | {
        name: parse_if_numeric(record[name]) for name in ("flow_time", *FEATURES)
    }


def _generate_messages(rng: random.Random) -> list[tuple]:
    def generate_arrival_time() -> float:
        # Bursts around two period boundaries, on a grid that gives exact gaps of 10 and 30 seconds.
        burst_start = rng.choice([-640, -40, -40, 1_250])
        return (
            burst_start
            + rng.randrange(16) * 5
            + rng.choice([0, 0, 0, 0.000_001, 0.000_9, 1.999])
        )

    def generate_payload(seconds: float) -> str:
        record = _generate_flow(
            rng,
            BASE_EPOCH
            + int(seconds)
            - rng.choice([-50, 3, 70, 600, 601, SECONDS_PER_DAY]),
        )
        return payload(record if rng.random() < 0.2 else _with_json_numbers(record))

    arrival_times = [
        generate_arrival_time() for _ in range(330 + len(EDGE_CASE_PAYLOADS))
    ]
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *map(generate_payload, arrival_times[len(EDGE_CASE_PAYLOADS) :]),
    ]
    # A sparse source: its streak spans several periods and its gaps test the session gap threshold.
    for seconds in (-1_300, -1_270, -1_239.999, -700, -10, 20, 1_300):
        arrival_times.append(seconds)
        payloads.append(payload(make_flow(src_ip="slow", flow_duration=500)))
    rows = [
        (i, i % 3, i // 3 + i // 50 * 4, timestamp_at(seconds), None, text)
        for i, (seconds, text) in enumerate(zip(arrival_times, payloads))
    ]
    rows += rng.sample(rows, 40) + [rows[60]] * 20
    rng.shuffle(rows)
    return rows


def _generate_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(HEADERS)
    valid_line = csv_line(make_flow())
    edge_case_lines = [
        *("", "   ", "\t", header, "status: ok", "#comment"),
        *(valid_line + ",extra", valid_line[:60], "," * 80),
        *(
            '"cut off',
            'a"b' + valid_line,
            '"a"b' + valid_line,
            ' "a",' + valid_line,
            '"""",""',
            valid_line + ',"x',
        ),
    ]
    files = {
        "no rows.csv": [header],
        "Big.csv": [header],
        "big.csv": [valid_line],
        "c.csv": [header],
    }
    flow_lines = [
        csv_line(_generate_flow(rng, BASE_EPOCH), rng.random() < 0.1)
        for _ in range(120)
    ]
    for text in [
        *flow_lines,
        *edge_case_lines,
        csv_line(make_flow(src_ip="only in the delivery")),
    ]:
        files[rng.choice(["Big.csv", "Big.csv", "big.csv", "c.csv"])].append(text)
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def generate_date() -> str | None:
        valid_dates = [
            "1/1/2015",
            "16/12/2015",
            "22/2/2016",
            "23/02/2016",
            "24/02/2016",
            "25/2/2016",
        ]
        return rng.choice(EDGE_CASE_DATES if rng.random() < 0.3 else valid_dates)

    addresses = [TRACKED_ADDRESS] * 5 + [None, "", "b", "unknown"]
    requests = [
        (rng.choice(addresses), rng.choice(TYPES), generate_date(), generate_date())
        for _ in range(250)
    ]
    requests += [(TRACKED_ADDRESS, "P2P", "1/1/0001", "31/12/9999")] * 3
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_write_times(rng: random.Random) -> list:
    seconds, times = -100.0, []
    for _ in range(60):
        seconds += rng.choice([0, 0, 2.001, 2, 2, 2, 10, 10.001, 45])
        times.append(timestamp_at(round(seconds, 3)))
    times += [timestamp_at(-3 * SECONDS_PER_DAY), timestamp_at(-3 * SECONDS_PER_DAY)]
    rng.shuffle(times)
    return times


def _generate_tracker_writes(rng: random.Random) -> list[tuple]:
    return [
        (
            write_id,
            time,
            _generate_address(rng),
            *(rng.choice([None, 1.0, 2.5, 90.0]) for _ in range(4)),
        )
        for write_id, time in enumerate(_generate_write_times(rng))
    ]


def _generate_popularity_writes(rng: random.Random) -> list[tuple]:
    counts = [None, 0, 1, 2**31 - 1]
    rows = [
        (
            write_id,
            time,
            *(_generate_address(rng) for _ in range(3)),
            *rng.choices(counts, k=3),
        )
        for write_id, time in enumerate(_generate_write_times(rng))
    ]
    rng.shuffle(rows)
    return rows


def _generate_models(rng: random.Random) -> list[tuple]:
    def make_weights(**overrides: float) -> list[float]:
        return [overrides.get(name, 0.0) for name in FEATURES]

    return [
        (
            9,
            timestamp_at(-20),
            -2.03,
            make_weights(flow_duration=0.07, total_bwd_packets=-0.001_3),
        ),
        (2, timestamp_at(-600), 0.0, make_weights()),
        (4, timestamp_at(-20), 0.51, make_weights(total_fwd_packet=-0.25)),
        (5, timestamp_at(1_255), -1.0, [rng.gauss(0.004, 0.01) for _ in FEATURES]),
        (7, timestamp_at(1_270), -3.0, make_weights(flow_duration=0.125)),
    ]


_BUILDERS = {
    "flows": _generate_flows,
    "flow_messages": _generate_messages,
    "capture_lines": _generate_lines,
    "report_requests": _generate_requests,
    "tracker_writes": _generate_tracker_writes,
    "popularity_writes": _generate_popularity_writes,
    "saved_models": _generate_models,
}


def generate_edge_case_rows(table: str, seed: int = 0) -> list[tuple]:
    """Generate the rows of one table, deterministically for a given seed."""
    return _BUILDERS[table](random.Random(f"{table} {seed}"))


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        write_table(
            data_dir / f"{name}.parquet", schema, generate_edge_case_rows(name, seed)
        )
