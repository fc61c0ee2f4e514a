"""Small test tables covering ties, boundary values and malformed input. All rows, even corrupted ones, are synthetic.

Timestamps fall on a coarse grid with one microsecond of jitter, and there are few hosts, so many rows land exactly
on or just past thresholds such as "at most three seconds later".
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

MIDNIGHT = datetime(2017, 3, 8)
# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2017, 3, 12, 2, 30)
SENSORS = ["core", "core", "core", "edge/1 ü+%20", "007"]
CLIENTS = ["10.0.0.1.40000", "10.0.0.1.40001", "10.0.0.2.40000", "010.0.0.2.00080"]
SERVERS = ["192.0.2.10.80", "192.0.2.10.80", "10.200.0.53.53"]
EDGE_CASE_ENDPOINTS = [
    *(
        "10.0.0.3",
        "10.0.0.256.80",
        "10.0.0.1.65535",
        "10.0.0.1.65536",
        "10.0.0",
        "10.0.0.1.",
        "2001",
    ),
    *(
        "192.0.2.100.8080",
        "192.0.2.10",
        "1.2.3.80",
        "10.200.0.22.22",
        "10.200.0.22.5000",
        "10.255.0.1.022",
    ),
]
TCP_FLAGS = ["S", "S", "S", "S.", "S.", ".", "P.", "P.", "F.", "FP.", "R", "R.", "SEW"]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "packet_lines": _make_packet_lines(rng),
        "packet_records": _make_packet_records(rng),
        "dashboard_selections": _make_dashboard_selections(),
        "json_lines": _make_json_lines(rng),
        "verbose_lines": _make_verbose_lines(rng),
        "captures": [
            (capture_id, "core", date(2017, 3, 9 + capture_id), "benign")
            for capture_id in range(4)
        ],
        "flow_records": _make_flow_records(rng),
        "flow_csv_lines": _make_flow_csv_lines(rng),
        "cpu_reports": _make_cpu_reports(rng),
        "heartbeats": _make_heartbeats(rng),
        "log_entries": _notes(rng, 60),
        "tickets": _notes(rng, 12),
    }


def _jitter_timestamp(
    rng: random.Random, base_ts: datetime, max_seconds: int
) -> datetime:
    return base_ts + timedelta(
        seconds=rng.randint(-max_seconds, max_seconds),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _delivered(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Assign random IDs and duplicate some rows to simulate at-least-once delivery."""
    rows_with_ids = [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 10**6), len(rows)), rows)
    ]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 8)


def _make_packet_text(rng: random.Random) -> str:
    endpoints = [
        rng.choice(CLIENTS),
        rng.choice(SERVERS if rng.random() < 0.9 else EDGE_CASE_ENDPOINTS + CLIENTS),
    ]
    rng.shuffle(endpoints)
    seq_start = rng.randrange(0, 60, 10)
    query_id = rng.choice(["7", "07"])
    length = rng.choice([0, 10, 20, 1448, "", 10**9])
    dns_query = f"{query_id}+ {rng.choice(['A', 'AAAA'])}? Www.Kelo.test. (31)"
    dns_response = f"{query_id} {rng.choice(['1/0/0 A 198.18.0.9', '0/0/0', 'NXDomain 0/0/0'])} (47)"
    details = [
        dns_query,
        dns_query,
        dns_response,
        dns_response,
        f"{dns_query}: {dns_response}",
    ]
    if "10.200.0.53.53" not in endpoints:
        seq_field = rng.choice(
            [
                f"seq {seq_start}:{seq_start + rng.choice([10, 20])}, ",
                f"seq {seq_start}, ",
                "",
            ]
        )
        details = [
            f"Flags [{rng.choice(TCP_FLAGS)}], {seq_field}win 500, length {length}"
        ] * 9
        details.append(f"UDP, {seq_field}length {length}")
    elif rng.random() < 0.15:
        endpoints = ["10.200.0.53.53"] * 2
    return f"IP {endpoints[0]} > {endpoints[1]}: {rng.choice(details)}"


def _make_packet_lines(rng: random.Random) -> list[tuple]:
    delays = [*[0.25] * 16, 60, 60.000001, 1800, -5, 43200, -43200]
    rows = []
    for base_ts, jitter_seconds, count in [
        (MIDNIGHT, 40, 700),
        (MIDNIGHT, 900, 700),
        (DST_GAP_TIMESTAMP, 5, 20),
    ]:
        for _ in range(count):
            ts = _jitter_timestamp(rng, base_ts, jitter_seconds)
            arrival_ts = ts + timedelta(seconds=rng.choice(delays))
            rows.append(
                (
                    rng.choice(SENSORS),
                    arrival_ts,
                    f"{ts:%H:%M:%S.%f} {_make_packet_text(rng)}",
                )
            )
    for _ in range(90):
        ts = _jitter_timestamp(rng, MIDNIGHT, 12)
        rows.append(
            (
                "core",
                ts,
                f"{ts:%H:%M:%S.%f} IP 100.64.0.{rng.randrange(30)}.999 > 10.0.0.9.443: Flags [S],",
            )
        )
    edge_case_lines = [
        *(None, "", "   ", "bad length ?", "two\nlines\r"),
        *("１２:３０:４５.１２３ IP length ７", 'größe "→" 測試 🛰\\'),
        "24:00:00.000000 IP 10.0.0.1.1 > 10.0.0.2.2: Flags [S], length 0",
        "23:59:60.000000 ARP, Request who-has 10.0.0.9 tell 10.0.0.1, length 28",
        "23:59:59,500000 IP 10.0.0.1 > 10.0.0.2: ICMP echo request, length 64",
        "23:59:59.1234567 IP 10.0.0.1.1 > 10.0.0.2.2: UDP, length 1",
        "23:59:59.5 IP6 2001:db8::2.40002 > 2001:db8::1.80: Flags [.], ack 1, win 500, length 0",
    ]
    return _delivered(
        rng,
        rows
        + [("core", MIDNIGHT, line) for line in edge_case_lines]
        + [("", MIDNIGHT, "only junk")],
    )


def _make_packet_records(rng: random.Random) -> list[tuple]:
    hosts = [f"10.{rng.randrange(2)}.0.{octet}" for octet in range(1, 25)] + [
        "10.200.0.66"
    ]
    edge_case_times = [
        None,
        "",
        "9:00:00.1",
        "09:00:00",
        "25:00:00.0",
        "09:00:00.5",
        "09:00:00.5\n",
        "02:30:00.25",
    ]
    edge_case_texts = [
        None,
        None,
        "",
        " 10.0.0.1.80",
        "10.0.0.1.80\n",
        'failed, "no match"\r\n',
        "*",
        "null",
        "￿",
        "🛰",
    ]

    def make_record(
        day: int,
        offset_seconds: float,
        source: str,
        destination: str,
        flags: str | None = "S",
    ) -> list:
        ts = datetime(2017, 3, day, 9) + timedelta(seconds=offset_seconds)
        length = rng.choice(
            ["0", "007", "1448", "999999999", "1000000000", "", " 5", None]
        )
        loaded_at = datetime(2017, 3, day + rng.randrange(2), rng.choice([0, 23]))
        time_str = f"{ts:%H:%M:%S.%f}"
        packet_id = rng.randrange(600)
        sensor = rng.choice(SENSORS)
        return [
            packet_id,
            sensor,
            ts.date(),
            time_str,
            source,
            destination,
            flags,
            length,
            loaded_at,
        ]

    def pick_endpoint() -> str:
        valid_endpoint = f"{rng.choice(hosts)}.{rng.choice([22, 80])}"
        return (
            valid_endpoint
            if rng.random() < 0.7
            else rng.choice(SERVERS + EDGE_CASE_ENDPOINTS + edge_case_texts)
        )

    days = [1, 2, 2, 12]
    rows = [
        make_record(
            rng.choice(days),
            rng.randrange(0, 900, 20),
            pick_endpoint(),
            pick_endpoint(),
            rng.choice([*TCP_FLAGS, None, ""]),
        )
        for _ in range(700)
    ]
    for row in rng.sample(rows, 60):
        row[3] = rng.choice(edge_case_times)
    for port in range(45):
        rows.append(make_record(2, 280 + port, "10.0.0.7.5", f"10.0.0.8.{port}"))
        rows.append(make_record(12, 285 + port, "10.7.7.7.5", f"10.5.0.{port}.445"))
    for client, jitter in enumerate([0, 1, 5.5, 6.5, 30]):
        rows += [
            make_record(
                1, 60 * n + jitter * (n % 2), f"10.3.0.{client}.9", "203.0.113.5.443"
            )
            for n in range(7)
        ]
    for minute, count in [
        (0, 20),
        (5, 20),
        (6, 21),
        (12, 19),
        (898, 25),
        (900, 24),
        (903, 50),
        (909, 20),
    ]:
        sources = [None] if minute == 0 else ["10.4.0.10.1", "10.4.0.9.1", None]
        rows += [
            make_record(
                1, 60 * minute + n, sources[n % len(sources)], "10.4.0.1.80", "."
            )
            for n in range(count)
        ]
    return list(map(tuple, rows + rng.choices(rows[:800], k=80)))


def _make_dashboard_selections() -> list[tuple]:
    return [
        *[
            (1, None, None),
            (2, "source", "192.0.2.10.80"),
            (2, "source", "192.0.2.10.80"),
            (2, "Destination", "2001"),
        ],
        *[
            (3, "source", None),
            (4, "destination", "*"),
            (4, "destination", "null"),
            (5, "source", "never seen"),
        ],
        *[
            (6, side, endpoint)
            for side in ("source", "destination")
            for endpoint in (None, *SERVERS, *EDGE_CASE_ENDPOINTS)
        ],
    ]


def _make_json_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        *(None, "", " ", ",", "[", " ] ", "{", "{}", "[{}]", "null", "3"),
        *('{"time": "09:00:00.1"', ' {"length": 75} ,\r'),
        *(
            '{"flags": "S"}{"flags": "R"}',
            '{"flags": "S"}, {"flags": "R"}',
            '{"flags": "S"}]',
            '{"flags": "S"},,',
        ),
        *(
            "{'flags': 'S'}",
            '{"Flags": "S", "source": {"a": [1, true]}, "destination": ""}',
            '{"flags": "S"} x',
        ),
    ]
    rows = []
    for file_id, suffix in enumerate(["", ",", ","]):
        lines = list(edge_case_lines)
        for _ in range(60):
            fields = {
                "errors": [{"flags": "no match"}],
                "time": rng.choice(
                    [f"02:30:0{rng.randrange(3)}.5", "02:61:00.5", None]
                ),
                "source": rng.choice([*CLIENTS, None]),
                "destination": rng.choice([*SERVERS, None, 'ü "q"']),
                "flags": rng.choice([*TCP_FLAGS, None]),
                "length": rng.choice(["0", "75", "", None]),
            }
            lines.append(
                json.dumps(
                    dict(rng.sample(sorted(fields.items()), rng.choice([4, 6, 6])))
                )
                + suffix
            )
        rng.shuffle(lines)
        rows += [
            (file_id, 2 * n + 1, date(2017, 3, 11 + file_id % 2), line)
            for n, line in enumerate(lines)
        ]
    return rows


def _make_verbose_lines(rng: random.Random) -> list[tuple]:
    payloads = [
        [],
        [""],
        [
            "\tGET /a HTTP/1.1",
            "\thOsT:  Example.TEST ",
            "\tHost: second",
            "\tX-Note: Flags [R], length 999)",
            "",
        ],
        [
            "\tPOST /größe HTTP/1.0",
            None,
            "\tHost: in-the-body",
            "\t\t09:00:00.000100 IP decoy",
        ],
        ["\tGET / HTTP/1.1", "\tHost:", "10 packets captured", "    late continuation"],
        ["", "\tGET /after-an-empty-line HTTP/1.1"],
        ["\tGET / HTTP/1.1\r"],
        ["\tHTTP/1.1 200 OK", "\t" + "x" * 12_000],
        ["\tHTTP/1.0 404"],
    ]
    rows = []
    for capture_id in range(5):
        lines = [
            "listening on tap0",
            "    10.0.0.1.1 > 10.0.0.2.2: Flags [.], length 0",
            "\trest",
        ][: capture_id % 4]
        for _ in range(40):
            time_str = rng.choice(
                [
                    *(f"02:30:{n:02}.000100" for n in range(8)),
                    "02:30:09.5",
                    "29:00:00.000001",
                ]
            )
            endpoints = rng.choices([CLIENTS[0], SERVERS[0]], k=2)
            if rng.random() < 0.1:
                lines.append(
                    f"{time_str} ARP, Request who-has 10.0.0.9 tell 10.0.0.1, length 28"
                )
                continue
            lines.append(
                f"{time_str} IP (tos 0x0, ttl 60, id 1, offset 0, flags [DF], proto TCP (6), length 115)"
            )
            lines.append(
                f"    {endpoints[0]} > {endpoints[1]}: Flags [P.], seq 1:76, length 75: HTTP, length: 75"
            )
            lines += rng.choice(payloads)
        rows += [
            (capture_id, 3 * n + 1, line)
            for n, line in enumerate(lines[: len(lines) - capture_id])
        ]
    return [*rows, (9, 1, "a capture without packets")]


def _make_flow_fields(rng: random.Random) -> tuple:
    start = datetime(2017, 3, 7, 9) + timedelta(
        seconds=rng.choice([0, 1800, 3600]) + rng.randint(-4, 4)
    )
    valid_times = [
        f"{start:%m/%d/%Y %H:%M:%S}",
        f"3/7/2017 {start.hour}:{start:%M}",
        f"{start:%Y-%m-%d %H:%M:%S}",
    ]
    edge_case_times = [
        None,
        "",
        "02/30/2017 09:05",
        "13/07/2017 09:00",
        " 3/7/2017 9:00",
        "2017-3-7 09:00:00",
        "3/7/2017 9:60",
    ]
    durations = [0, 1, 999, 1000, 2000, 2500, 61_000] * 3 + [
        7_300_000,
        None,
        -1,
        -1500,
        86_400_001,
        10**18 - 1,
    ]
    rates = ["300", " 12.5 ", "0", "1e3", ".5", "7.", "-40", "+1.25E-3"] * 3
    rates += [None, "", "NaN", " NaN ", "nan", "12,5", "1d", "-Infinity", "\t5"]
    duration = rng.choice(durations)
    rate = rng.choice([*rates, *["Infinity"] * (10 if duration == 0 else 0)])
    return (
        rng.choice(valid_times if rng.random() < 0.9 else edge_case_times),
        duration,
        rate,
    )


def _make_flow_records(rng: random.Random) -> list[dict]:
    outliers = [("3/7/2017 9:10", 3000, "Infinity"), ("3/7/2017 9:11", 2000, "1e200")]
    outliers.append(("3/7/2017 9:09", 86_400_000, "3"))
    return [
        {
            "row_id": row_id,
            "flow_id": rng.choice(["a", "b", None]),
            "destination_ip": rng.choice(
                ["192.0.2.10", "192.0.2.10", "192.0.2.11", " 192.0.2.11", None]
            ),
            "flow_timestamp": start,
            "flow_duration": duration,
            "flow_bytes_per_s": rate,
            "label": rng.choice(["BENIGN", " benign ", "DDoS", "", None]),
        }
        for row_id, (start, duration, rate) in enumerate(
            [*(_make_flow_fields(rng) for _ in range(300)), *outliers]
        )
    ]


def _make_flow_csv_lines(rng: random.Random) -> list[tuple]:
    templates_by_header = {
        "Flow ID, Source IP, Timestamp, Flow Duration,Flow Bytes/s, Label": "f1,10.0.0.1,{0},{1},{2}, BENIGN",
        "\tflow bytes/s ,TIMESTAMP ,flow duration ,Timestamp,flow id": "{2},{0},{1},second copy,,surplus",
        "Flow ID,Timestamp,Flow Duration,Flow Bytes/S": "f3,{0},{1},{2}",
        None: "f4,{0},{1},{2}",
    }
    rows = [(9, 2, "a file, without, a first line")]
    for file_id, (header, template) in enumerate(templates_by_header.items()):
        lines = [
            template.format(
                *("" if value is None else value for value in _make_flow_fields(rng))
            )
            for _ in range(80)
        ]
        lines += [
            None,
            "",
            " ",
            ",,,,,",
            "short",
            header,
            template.format("3/7/2017 9:00", "+5", "1"),
        ]
        rows += [
            (file_id, line_no, line) for line_no, line in enumerate([header, *lines], 1)
        ]
    return rows


def _make_cpu_reports(rng: random.Random) -> list[tuple]:
    def format_report(
        date_str: str, time_str: str, idle: str, header: str = "CPU  %usr  %idle"
    ) -> str:
        return f"Linux 5.0 (tap) \t{date_str} \t(1 CPU)\n\n{time_str}  {header}\n{time_str}  all  12.50  {idle}\n"

    rows = []
    for _ in range(220):
        base_ts = rng.choice(
            [*[MIDNIGHT] * 8, datetime(2017, 3, 7, 12), DST_GAP_TIMESTAMP]
        )
        ts = _jitter_timestamp(rng, base_ts, rng.choice([20, 900]))
        time_str = f"{ts:{rng.choice(['%I:%M:%S %p', '%H:%M:%S'])}}"
        idle = rng.choice(
            [
                "0.00",
                "3",
                "3.01",
                "10.00",
                "55.55",
                "90",
                "100.00",
                "100.01",
                "85,00",
                "-1",
                "1e1",
            ]
        )
        rows.append(
            (
                rng.choice([*SENSORS[:4], "cpu only"]),
                ts,
                format_report(f"{ts:%m/%d/%Y}", time_str, idle),
            )
        )
    edge_case_reports = [
        *(
            None,
            "",
            "03/07/2017\n\nCPU",
            "03/07/2017\n\n\n",
            format_report("2017-03-07", "23:59:59", "5"),
        ),
        *(
            format_report("03/07/2017", time_str, "5")
            for time_str in ("00:59:59 AM", "13:00:00 PM", "11:59:59 XM", "1:02:03")
        ),
        format_report("02/30/2017", "23:59:59", "5"),
        format_report("03/07/2017", "23:59:59", ""),
        format_report(
            "03/07/2017", "23:59:58", "5 6 7 surplus", "CPU %usr %idle idle %date"
        ),
        format_report(
            "03/07/2017", "11:59:57 PM", "5 6 11:59:56", "CPU %usr %idle %MEM a:b"
        ),
    ]
    return _delivered(
        rng, rows + [("core", MIDNIGHT, text) for text in edge_case_reports]
    )


def _make_heartbeats(rng: random.Random) -> list[tuple]:
    rows = []
    for sensor in [*SENSORS[2:], "a-heartbeat"]:
        ts = MIDNIGHT - timedelta(minutes=8)
        for _ in range(70):
            ts += timedelta(seconds=rng.choice([0, 4, 4, 4, 12, 12, 13, 45]))
            message = f"{ts:%a %b} {ts.day:2} {ts:%H:%M:%S} UTC 2017: beep"
            rows.append(
                (f"{sensor}-heartbeat", _jitter_timestamp(rng, ts, 600), message)
            )
    base_message = "Tue Mar  7 23:00:04 UTC 2017: beep"
    mutations = [
        ("Tue", "Fri"),
        ("  7", " 07"),
        ("  7", " 7"),
        ("UTC", "CET"),
        ("Mar", "Mär"),
        ("Mar  7", "Feb 30"),
    ]
    mutations += [
        ("beep", "beep\n"),
        ("23:00", "23:60"),
        ("  7 23", " 12 02"),
        ("Tue", "tue"),
    ]
    rows += [
        (
            "old-heartbeat",
            MIDNIGHT,
            base_message.replace(*mutation).replace("2017", "2016"),
        )
        for mutation in mutations
    ]
    rows += [("core-heartbeat", MIDNIGHT, text) for text in (None, "", "beep")]
    return _delivered(
        rng,
        rows
        + [(topic, MIDNIGHT, base_message) for topic in ("scratch", "-heartbeat", "")],
    )


def _notes(rng: random.Random, count: int) -> list[tuple]:
    hosts = [endpoint.rpartition(".")[0] for endpoint in CLIENTS + SERVERS]
    hosts += [f" {hosts[0]}\t", "", None, "printer"]
    timestamps = [
        *(_jitter_timestamp(rng, MIDNIGHT, 400) for _ in range(count // 2)),
        None,
        datetime(1970, 1, 1),
    ]
    return _delivered(
        rng,
        [
            (rng.choice(hosts), MIDNIGHT, rng.choice(timestamps), f"note {n}")
            for n in range(count)
        ],
    )
