"""A small synthetic dataset with far more invalid values, ties and skew than real data.

One shop accounts for over half of the cycles, one of its machines for a third, and one cycle has 60 duplicates.
Timestamps are coarse-grained, so cycle, shift, break and day boundaries often coincide.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import encoded, make_setting, write_tables

FIRST_DAY = date(2024, 3, 1)
DAYS = [FIRST_DAY + timedelta(days=offset) for offset in (0, 1, 2, 7, 8, 9, 10, 16)]
NAMES = ["A", "a", "가", 'B, "b" ', "", "two\r\nlines", "\U0001f527", "￮"]

ENTERPRISES = [
    (0, "zero", "Zero"),
    (1, "big", '(주)큰, "공장"/1'),
    (2, "twin", "Twin"),
    (3, "twin", None),
    (4, "nameless", None),
    (5, None, "No code"),
    (6, "quiet", ""),
]
MACHINES = list(
    enumerate(
        ["10", "2", "A1", None, " 2", "2.5", "-4", "4e1", "987654321012", ""], start=1
    )
)
SHOP_MACHINES = {
    "big": [1, 1, 1, 1, 1, 2, 3, 4, 5],
    "twin": [6, 7, 1],
    "zero": [8, 9, 99],
    "nameless": [10],
    "quiet": [2],
}


def write_dirty_tables(folder, seed=7):
    rng = random.Random(seed)
    return write_tables(
        folder,
        enterprises=ENTERPRISES,
        machines=MACHINES,
        cycles=_generate_cycles(rng),
        lot_summary=_generate_lot_summary(rng),
        work_times=_generate_work_times(rng),
        ref_codes=_generate_ref_codes(),
        report_requests=_generate_messages(rng, 150, _random_report_payload),
        dispatch_requests=_generate_messages(rng, 14, _random_dispatch_payload),
    )


def _with_nulls(rng, row, null_rate=0.02):
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _random_timestamp(rng):
    midnight = datetime.combine(rng.choice(DAYS), datetime.min.time())
    second_of_day = rng.choice(
        [rng.randrange(0, 86400, 300)] * 12
        + [0, 86399, 86399.5, rng.randrange(86_400_000) / 1000]
    )
    return midnight + timedelta(seconds=second_of_day)


def _random_cycle(rng):
    ent_code = rng.choice(
        ["big"] * 14
        + ["twin"] * 4
        + ["zero"] * 2
        + ["nameless", "quiet", "BIG", "big "]
    )
    start = _random_timestamp(rng)
    period_ms = rng.choice(
        [300_000] * 6 + [600_000] * 4 + [1_800_000, 0, -500, 400, 302_000, 302_001]
    )
    elapsed_ms = rng.choice(
        [period_ms] * 150 + [300_000] * 20 + [86_400_000, 86_401_000]
    )
    idle_ms = rng.choice(
        [rng.randrange(0, 60_000, 500)] * 5
        + [int(rng.paretovariate(0.8) * 30_000)] * 2
        + [0, -2500]
    )
    values = {
        "ent_code": ent_code,
        "mkey": rng.choice(SHOP_MACHINES.get(ent_code, [1])),
        "machine_name": rng.choice(NAMES[:1] * 12 + NAMES),
        "lot": (
            rng.choice([1] * 12 + [2] * 3 + [rng.randrange(3, 200)])
            if ent_code == "big"
            else rng.randrange(40) // 10
        ),
        "program": rng.choice(["P1"] * 10 + ["p1", "P1 ", "P2", "P2", ""]),
        "plan_count": rng.choice([0, 0, -1, 3, 50, 5000]),
        "part_count": rng.randrange(-1, 9),
        "start_ts": start,
        "end_ts": start + timedelta(milliseconds=elapsed_ms),
        "period_ms": period_ms,
        "active_ms": rng.choice(
            [rng.randrange(200_000, 330_000, 250)] * 15 + [0, -1, 900_000]
        ),
        "idle_ms": rng.choice(
            [0, 0, 0, 0, -1000, idle_ms]
            if ent_code == "zero"
            else [idle_ms] * 99 + [4_000_000_000]
        ),
    }
    return _with_nulls(rng, values)


def _generate_cycles(rng):
    rows = [_random_cycle(rng) for _ in range(900)]
    hot_key_row = next(
        row
        for row in rows
        if None not in row.values() and (row["ent_code"], row["mkey"]) == ("big", 1)
    )
    rows += rng.sample(rows, 40) + [hot_key_row] * 60

    def sample_arrival_time(row):
        delay_hours = rng.choice([0] * 20 + [12, 13, 72])
        return (row["start_ts"] or _random_timestamp(rng)) + timedelta(
            hours=delay_hours
        )

    sequenced_rows = [
        {"seq": 3 * i - 50, **row}
        for i, row in enumerate(sorted(rows, key=sample_arrival_time))
    ]
    return rng.sample(sequenced_rows, len(sequenced_rows))


def _generate_lot_summary(rng):
    def generate_row():
        start = _random_timestamp(rng)
        values = {
            "report_date": rng.choice(DAYS[1:]),
            "ent_id": rng.choice([1] * 6 + [0, 2, 3, 4, 6, 77]),
            "mkey": rng.randrange(1, 8),
            "lot": rng.randrange(3),
            "ent_name": rng.choice(NAMES),
            "machine_no": rng.choice(["10", "2", " 2"]),
            "machine_name": rng.choice(NAMES),
            "program": rng.choice(["P1", "\\N", "#"]),
            "parts_made": rng.randrange(4),
            "work_start": start,
            "work_end": start + timedelta(microseconds=rng.randrange(10**9)),
            "net_work_s": rng.choice([-5, 0, 100, 3600]),
            "net_active_s": rng.choice([0, 50, 4000]),
            "util_vs_work": rng.choice([rng.random(), 1e-9, 1.5e12, float("inf")]),
        }
        return _with_nulls(rng, values, 0.06)

    rows = [generate_row() for _ in range(160)]
    hot_key_row = next(row for row in rows if None not in row.values())
    return rows + rng.sample(rows, 15) + [hot_key_row] * 80


def _generate_work_times(rng):
    bounds = [*range(0, 86401, 3600), 0, 86400, 86400, -1, 86401]

    def generate_interval(kind):
        start = rng.choice(bounds)
        end = (
            (start + rng.choice([0, 600, 1800, 5400])) % 86400
            if kind == "BRK"
            else rng.choice(bounds)
        )
        values = {
            "ent_id": rng.choice([1, 1, 2, 3, 4, 77]),
            "kind": kind,
            "start_sod": start,
            "end_sod": end,
        }
        return _with_nulls(rng, values, 0.04)

    rows = [
        generate_interval(rng.choice(["BRK"] * 5 + ["WRK"] * 3 + ["brk"]))
        for _ in range(60)
    ]
    rows.append(
        {"ent_id": 2, "kind": "BRK", "start_sod": -(2**31), "end_sod": 2**31 - 1}
    )
    return (
        rows
        + rows[:8]
        + [{"ent_id": 1, "kind": "BRK", "start_sod": 84600, "end_sod": 1800}] * 70
    )


def _generate_ref_codes():
    recipient_lists = {
        "1": "b@big.example, Shared@x.example,  shared@X.example, , a@x.example,b@x.example, Ä@x.example, ä@x.example",
        "001": "z@big.example",
        " 2": "shared@x.example",
        "2-old": None,
        "3": "",
        "test": "trial@x.example, no address, a@b@c",
        "77": "gone@x.example",
        "9" * 20: "huge@x.example",
        None: "keyless@x.example",
        "6": None,
    }
    rows = [
        make_setting("proc_report_recvs", key, text, name=key and key[:2])
        for key, text in recipient_lists.items()
    ]
    multipliers = [
        make_setting("proc_report_const", "1", number=k)
        for k in (1.25, 3.0, None, float("nan"), float("-inf"))
    ]
    other_settings = [
        make_setting("proc_report_const", "2", number=0.5),
        make_setting("proc_report_ver_hist", "1", "v2: 100% new\nv1"),
        make_setting("proc_report_ver_hist", "1", "v3"),
        make_setting("PROC_REPORT_RECVS", "6", "other@x.example"),
    ]
    return rows + rows[2:3] * 60 + multipliers + other_settings


def _random_date_text(rng):
    return rng.choice(
        [str(rng.choice(DAYS[:6]))] * 9
        + ["0000-00-00"] * 2
        + ["2024-02-30", "2024-3-2", "", None]
    )


def _random_report_payload(rng):
    ent_id = rng.choice([1, 1, 1, "1", "01", 2.0, " 2", 3, 6, 6, "x", 77, None])
    payload = {"ent_id": ent_id, "report_date": _random_date_text(rng)}
    return payload | rng.choice(
        [{}] * 3
        + [
            {"recv_email_addr": recipients}
            for recipients in ("a@x.example, b@x.example", "", None)
        ]
    )


def _random_dispatch_payload(rng):
    overrides = [
        {},
        {"only_receive_email": "검토@x.example"},
        {"only_receive_email": ""},
    ]
    return {"report_date": _random_date_text(rng)} | rng.choice(overrides)


def _generate_messages(rng, count, payload_factory):
    malformed_payloads = [
        None,
        "",
        "{not base64}",
        *map(encoded, [b'{"a": "\xff"}', '{"ent_id": 1', "[{}]", "null"]),
    ]
    rows = [
        {
            "request_id": 100 + i,
            "published_at": _random_timestamp(rng),
            "data": (
                rng.choice(malformed_payloads)
                if rng.random() < 0.15
                else encoded(payload_factory(rng))
            ),
        }
        for i in range(count)
    ]
    return rows + rows[:3] + rows[3:4] * (count // 2)
