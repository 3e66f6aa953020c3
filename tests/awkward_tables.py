"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the corrupted CSV text.
"""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

from flowsieve.schemas import CSV_COLUMNS, MEASURES
from tests.builders import DAY, HEADER, make_delivery, make_flow, write_tables

SKEWED_HOST = 0.625
HOSTS = [
    0.25,
    -0.25,
    0.15,
    -0.04,
    0.04,
    0.0,
    -0.0,
    1.45,
    -2.75,
    1e6,
    *(n / 16 for n in range(40)),
]

# Bursts span day boundaries, a week boundary, and New York's spring DST gap.
BURST_STARTS = [
    2 * DAY - 900,
    3 * DAY - 900,
    5 * DAY - 900,
    7 * DAY - 900,
    69 * DAY + 6600,
]

MALFORMED_FIELDS = [
    *[
        "",
        " ",
        "NaN",
        "n/a",
        "NULL",
        '""',
        '"1,5"',
        '" 2.5 "',
        ' "3"',
        "12kB",
        "1e999",
        "-inf",
    ],
    *[
        "0x1F",
        "1d",
        "٣",
        "+.5e-1",
        "7.",
        "1.0",
        "2",
        "-0",
        "\t1",
        '"open',
        'a""b',
        "x" * 20_000,
    ],
]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(7)
    flows = _generate_flows(rng, 900)
    return write_tables(
        data_dir,
        flows=flows,
        flow_feed=_generate_feed(rng, flows),
        warehouse_flows=_generate_warehouse_flows(rng, flows),
        scored_flows=_generate_scored_flows(rng),
        flow_csv_lines=_generate_csv_lines(rng),
        stored_forest=_generate_malformed_forest(rng),
        gateway_flows=flows + [make_flow(2**41 + i, 61 * i) for i in range(30)],
    )


def _generate_clean_flow(rng: Random, row_id: int) -> dict:
    def sample_measure() -> float:
        return rng.randint(-2048, 2048) / 1024

    offset = rng.choice([300 * rng.randrange(6), rng.randrange(1800 * 4) / 4])
    is_outlier = rng.random() < 0.03
    return make_flow(
        row_id,
        rng.choice(BURST_STARTS) + offset,
        source_ip=SKEWED_HOST if rng.random() < 1 / 3 else rng.choice(HOSTS),
        destination_ip=rng.choice([*HOSTS, SKEWED_HOST, 99.0]),
        destination_port=float(rng.randrange(12)),
        protocol=rng.choice([0.5] * 12 + [0.0, -0.0, 3.0, -3.0]),
        bytes_sent=sample_measure() + 64 * is_outlier,
        bytes_received=sample_measure(),
        packets_sent=sample_measure(),
        packets_received=sample_measure(),
        duration=sample_measure(),
        is_anomaly=1 if is_outlier else rng.choice([0] * 40 + [None] * 5 + [1, 2]),
    )


def _generate_dirty_flow(rng: Random, row_id: int) -> dict:
    row = _generate_clean_flow(rng, row_id)
    while rng.random() < 0.15:
        row[rng.choice(MEASURES)] = rng.choice([None, math.nan, math.inf, -math.inf])
    if rng.random() < 0.04:
        row["protocol"] = rng.choice([math.nextafter(3, 4), -17.0])
    return row


def _generate_flows(rng: Random, count: int) -> list[dict]:
    rows = [_generate_dirty_flow(rng, 3 * i) for i in range(count)]
    duplicates = rng.sample(rows, 60) + [rows[1]] * 30
    rows += [{**row, "row_id": 2**40 + i} for i, row in enumerate(duplicates)]
    rows.append({**_generate_clean_flow(rng, -5), "protocol": 2.25})
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: Random, flows: list[dict]) -> list[dict]:
    row_ids = [row["row_id"] for row in flows[:80]] + list(range(10_000, 10_600))
    rows = []
    for delivery_id in range(700):
        row_id = row_ids[0] if rng.random() < 0.1 else rng.choice(row_ids)
        delay = rng.choice([-30, 0, 5, 5, 5, 600, 600.25, 2 * DAY])
        rows.append(
            make_delivery(delivery_id, _generate_dirty_flow(rng, row_id), delay)
        )
    conflicting_rows = [
        {**row, **_generate_clean_flow(rng, row["row_id"]), "delivery_id": 1000 + i}
        for i, row in enumerate(rows[:20])
    ]
    rows += conflicting_rows + rng.sample(rows, 50) + [rows[3]] * 40
    rng.shuffle(rows)
    return rows


def _generate_warehouse_flows(rng: Random, flows: list[dict]) -> list[dict]:
    def nullify_non_finite(row: dict) -> dict:
        non_finite_columns = (
            name
            for name in MEASURES
            if row[name] is not None and not math.isfinite(row[name])
        )
        return {**row, **dict.fromkeys(non_finite_columns)}

    rows = [nullify_non_finite(row) for row in flows[:700]]
    stale_rows = [{**row, "duration": 9.0} for row in rows[:30]]
    backdated_rows = [
        {**row, "flow_time": row["flow_time"] - timedelta(days=40)}
        for row in rows[30:40]
    ]
    unmatched_rows = [_generate_clean_flow(rng, 5_000_000 + i // 2) for i in range(10)]
    return rows[20:] + rows[100:160] + stale_rows + backdated_rows + unmatched_rows


def _generate_scored_flows(rng: Random) -> list[dict]:
    rows = []
    for row_id in range(1200):
        row = _generate_clean_flow(rng, 7 * row_id)
        score = rng.randint(-6, 40) / 128 - (row["is_anomaly"] == 1) / 8
        row["anomaly_score"] = score or rng.choice([0.0, -0.0])
        row["prediction"] = rng.choice([-1 if score < 0 else 1] * 18 + [-1, 0, 1])
        row["is_heavy_hitter"] = int(rng.random() < 0.2)
        rows.append(row)
    return rows


def _generate_csv_lines(rng: Random) -> list[dict]:
    def generate_data_line(header: str) -> str:
        field_count = header.count(",") + 1
        field_count += rng.choice([0] * 12 + [-3, 2])
        fields = [
            (
                rng.choice(MALFORMED_FIELDS)
                if rng.random() < 0.04
                else str(rng.randint(-8, 8) / 8)
            )
            for _ in range(field_count)
        ]
        return rng.choice([",".join(fields)] * 20 + ["", "   ", header])

    columns = list(CSV_COLUMNS)
    headers = {
        "a.csv": HEADER,
        "B.csv": ",".join(f'" {name} "' for name in reversed(columns)),
        "é.csv": ",".join([*columns[:-1], "Note", "isanomaly"]),
        "a b.csv": ",".join([*columns, "SourceIP"]),
        "blank_header.csv": "",
    }
    rows = [{"file_name": "header_only.csv", "line_no": 1, "line_text": HEADER}]
    for file_name, header in headers.items():
        line_numbers = sorted(rng.sample(range(1, 100_000), 150))
        lines = [header, *(generate_data_line(header) for _ in line_numbers[1:])]
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": line}
            for line_no, line in zip(line_numbers, lines)
        ]
    rng.shuffle(rows)
    return rows


def _generate_malformed_forest(rng: Random) -> list[dict]:
    """Generate trees with missing nodes, unknown features and empty nodes; one has no root."""
    return [
        {
            "tree_id": tree_id,
            "node_no": node_no,
            "feature": rng.choice(["packet_size", "duration"] * 12 + ["colour", None]),
            "threshold": None if rng.random() < 0.03 else rng.randint(-24, 24) / 8,
            "n_samples": rng.randint(0, 300 // (node_no + 1) + 2),
        }
        for tree_id in range(-2, 18)
        for node_no in range(0, 64)
        if rng.random() < 0.95 and (tree_id, node_no) != (3, 1)
    ]
