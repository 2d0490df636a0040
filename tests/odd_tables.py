"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import cycle

from lapsewatch.dates import day_text
from lapsewatch.functions.buckets import BUCKET_LABELS
from lapsewatch.queries.marketplace import AS_OF
from lapsewatch.sources.tables import TABLE_SCHEMAS
from tests.support import make_cargo_line, make_user_line, write_parquet

HIGH_VOLUME_SHIPPER_ID = 7
SHIPPER_IDS = [*range(40), -5, 2**63 - 1, -(2**63)]
# Intervals between consecutive active days, covering both sides of every bucket boundary and of 90 idle days.
POSTING_GAP_PATTERNS = [
    [1],
    [1, 1, 2, 3],
    [7],
    [3, 11, 12],
    [16, 17, 31, 32],
    [32, 90, 91, 92],
    [1, 1, 1, 60],
]
INVALID_DATES = [
    "",
    "20170230",
    "2017-05-01",
    " 20170501",
    "20170501 ",
    "２０１７０５０１",
    "2017051",
]
INVALID_PROFILE_ITEMS = [
    "(0,1,1.000)\t",
    "\t(0,1,1.000)",
    "(0,1,0.500)\t(0,1,0.500)",
    "(0,1,0.500) (1,1,0.500)",
    "(11,1,1.000)",
    "(0,0,0.000)",
    "(0,01,1.000)",
    "(0,1000000000,1.000)",
    "(0,1,1.001)",
    "(0,1,0.50)",
    "([31,],1,1.000)",
]


def build():
    rng = random.Random(11)
    return {
        "cargo_msgs": _generate_messages(rng),
        "user_info": _generate_accounts(rng),
        "lost_users": _generate_lost_users(rng),
        "cargo_lines": _generate_cargo_lines(rng),
        "user_lines": [(line,) for line in _generate_user_lines()],
        "hist_profile_lines": [
            (line,) for line in _generate_profile_lines(rng, date(2017, 1, 28))
        ],
        "new_profile_lines": [
            (line,) for line in _generate_profile_lines(rng, date(2017, 2, 27))
        ],
        "customer": [(key, rng.choice(["A", "b ", "", None])) for key in range(12)],
        "orders": _generate_timestamped_rows(
            rng, date(2001, 8, 2), [[*range(14), None]]
        ),
        "events": _generate_timestamped_rows(
            rng, date(2024, 1, 31), [[1, 2, None], ["a", "A", "", None]]
        ),
        "outreach_log": _generate_outreach_entries(rng),
    }


def write(tables, output_dir):
    for name, records in tables.items():
        write_parquet(output_dir / f"{name}.parquet", TABLE_SCHEMAS[name], records)
    return str(output_dir)


def _generate_active_days(rng, lookback_days):
    intervals = rng.choice(POSTING_GAP_PATTERNS)
    active_day = AS_OF - timedelta(rng.randrange(lookback_days))
    end_date = AS_OF - timedelta(rng.choice([-3, 0, 0, 1, 11, 40, 91, 150]))
    days = [active_day]
    while (active_day := active_day + timedelta(rng.choice(intervals))) <= end_date:
        days.append(active_day)
    return days


def _generate_messages(rng):
    posts = [
        (key, post_day)
        for key in [*SHIPPER_IDS, None]
        for post_day in _generate_active_days(rng, 380)
    ]
    posts += rng.choices(
        [p for p in posts if p[0] == HIGH_VOLUME_SHIPPER_ID], k=len(posts) // 2
    )
    delays = [0, 0, 0, 0, 0, 1, 3, 6, 7, 7, 8, 49, -1]
    deliveries = [
        (key, post_day, post_day + timedelta(rng.choice(delays)))
        for key, post_day in posts
    ]
    invalid_post_days = [
        None,
        date(1970, 1, 1),
        date(1582, 10, 10),
        date(2015, 2, 28),
        date.max,
    ]
    deliveries += [
        (key, post_day, date(2016, 12, 31))
        for key, post_day in enumerate(invalid_post_days * 2)
    ]
    deliveries += [
        (100, AS_OF, AS_OF),
        (101, None, AS_OF),
        (102, date(2018, 1, 1), AS_OF),
    ]

    def make_message(msg_id, shipper_id, post_day, dt):
        cities = rng.choices(["1", "1", "2", " 2", "", None], k=2)
        price = rng.choice([None, 0, -100, 500, 500, 10**12])
        return msg_id, shipper_id, post_day, dt, None, *cities, None, None, price, None

    messages = [make_message(msg_id, *entry) for msg_id, entry in enumerate(deliveries)]
    redeliveries = [
        make_message(*m[:3], m[3] + timedelta(2)) for m in rng.sample(messages, 60)
    ]
    reused_id_messages = [
        make_message(3, *entry) for entry in rng.sample(deliveries, 20)
    ]
    return messages + redeliveries + reused_id_messages + messages[:30]


def _generate_accounts(rng):
    timestamps = [
        None,
        datetime(2014, 3, 1),
        datetime(2016, 6, 30, 23, 59),
        datetime(2017, 4, 2),
    ]
    signup_channels = cycle(
        ["referral", None, "app_store", "", "promotion", "Referral", None]
    )

    def make_account_version(user_id, phone, device):
        return (
            user_id,
            rng.choice(["2", "2", "2", "1", " 2", "", None]),
            rng.choice(["east", "East ", "unknown", "all", "￮", "\U0001f69a", None]),
            rng.choice(["1", "2", "all", None]),
            rng.choice([True, False, None]),
            phone,
            device,
            rng.choice(timestamps),
            rng.choice(timestamps),
            next(signup_channels),
        )

    match_keys = [None] * 30 + ["", "", "k1", "k2", "k3", "k4", "K1"]
    user_ids = rng.choices([*SHIPPER_IDS, 200, 201], k=110)
    versions = [
        make_account_version(user_id, rng.choice(match_keys), rng.choice(match_keys))
        for user_id in user_ids
    ]
    chained_accounts = [
        make_account_version(300 + n * 7 % 30, f"p{n // 2}", f"d{(n + 1) // 2}")
        for n in range(30)
    ]
    return versions + chained_accounts + versions[:10]


def _generate_lost_users(rng):
    entry_days = [None, date(2014, 1, 1), AS_OF, date(2019, 1, 1)]
    entry_days += [AS_OF - timedelta(days_ago) for days_ago in range(5, 300, 25)]
    entries = [
        (rng.choice([*SHIPPER_IDS, 999]), rng.choice(entry_days)) for _ in range(40)
    ]
    return entries + entries[:5]


def _generate_outreach_entries(rng):
    def make_entry(shipper_id):
        selection_day = AS_OF - timedelta(
            rng.choice([-2, 0, 29, 30, 31, *range(0, 380, 5)])
        )
        dt = selection_day + timedelta(rng.choice([0, 0, 0, 3, 21, -4]))
        channel = rng.choice(
            ["call", "call ", "SMS", "unknown", "￮", "\U0001f69a", None]
        )
        recorded_day = rng.choice(
            [selection_day] * 20 + [None, date(1970, 1, 1), date.max]
        )
        return (
            shipper_id,
            recorded_day,
            dt,
            channel,
            rng.choice([False, False, True, None]),
        )

    entries = [
        make_entry(rng.choice([*SHIPPER_IDS, 999, *[HIGH_VOLUME_SHIPPER_ID] * 20]))
        for _ in range(900)
    ]
    return entries + entries[:30]


def _generate_cargo_lines(rng):
    user_ids = [*map(str, range(30)), " 1", "01", "NULL", "ü", "stranger"]
    records = [
        (
            day_text(active_day + timedelta(rng.choice([0, 0, 0, 2, 35]))),
            user_id,
            day_text(active_day),
        )
        for user_id in user_ids
        for active_day in _generate_active_days(rng, 100)
    ]
    records += [
        ("20170510", "3", text) for text in [*INVALID_DATES, "19700101", "00010101"]
    ]
    records += [("20170510", "4", "99991231"), ("20170510", "", "20170510")]
    records += [
        (dt, "5", "20170301") for dt in ["2017-05-10", "20170431", "201705100", "a b/c"]
    ]
    # Put 7 of 80 gaps in one bucket: exact and 32-bit arithmetic round this ratio differently.
    offsets = [*range(74), *range(75, 89, 2)]
    records += [
        ("20170520", "tie", day_text(AS_OF - timedelta(days_ago)))
        for days_ago in offsets
    ]
    lines = [(dt, make_cargo_line(user_id, text)) for dt, user_id, text in records]
    valid_line = make_cargo_line("6", "20170515")
    malformed = [
        "",
        " ",
        "#" * 13,
        "#" * 12,
        valid_line[:20],
        f"{valid_line}#more#",
        f"#{valid_line}",
        f'"{valid_line}',
    ]
    return (
        lines
        + lines[:20]
        + [(dt, line) for line in malformed for dt in ("20170515", "20170301")]
    )


def _generate_user_lines():
    lines = [
        make_user_line(user_id)
        for user_id in [*map(str, range(26)), "NULL", "ü", "tie", "1", "1"]
    ]
    lines += [
        make_user_line(str(26 + n), user_type)
        for n, user_type in enumerate([" 2", "02", "２", ""])
    ]
    return [
        *lines,
        make_user_line("2", "1"),
        make_user_line(""),
        "01####2",
        "stranger###2",
        "",
        "  ",
    ]


def _generate_profile_lines(rng, end_date):
    def random_items():
        labels = rng.sample(BUCKET_LABELS, rng.choice([0, 1, 1, 2, 3, 6, 14]))
        counts = [rng.choice([1, 1, 2, 7, 33, 73]) for _ in labels]
        total = sum(counts) + rng.choice([0, 0, 0, 5])
        return "\t".join(
            f"({label},{n},{n / total:.3f})" for label, n in zip(labels, counts)
        )

    def random_last_day():
        return day_text(
            end_date - timedelta(rng.choice([-9, 0, 1, 3, 4, 11, 12, 17, 32, 90, 91]))
        )

    user_ids = rng.choices([*map(str, range(70)), " 1", "NULL"], k=110)
    lines = [f"{user_id}#{random_items()}#{random_last_day()}" for user_id in user_ids]
    lines += [
        f"huge#(0,999999999,1.000)\t(1,999999999,1.000)#{random_last_day()}#extra"
    ] * 3
    lines += [
        f"edge{n}#(0,7,0.{10 - n}00)\t([31,),3,0.{n}00)#20161201" for n in (1, 2, 3)
    ]
    lines += [f"1#{text}#20170101" for text in INVALID_PROFILE_ITEMS] + [
        f"2##{text}" for text in INVALID_DATES
    ]
    return [*lines, *lines[:8], "", " ", "3#", "##20170101", "##"]


def _generate_timestamped_rows(rng, end_date, key_choices):
    midnight = datetime(end_date.year, end_date.month, end_date.day)
    timestamps = [
        None,
        midnight,
        midnight + timedelta(1),
        midnight + timedelta(1, microseconds=-1),
    ]
    timestamps += [
        midnight - timedelta(hours=rng.randrange(24 * 400)) for _ in range(80)
    ]
    return [(*map(rng.choice, key_choices), rng.choice(timestamps)) for _ in range(70)]
