"""Small source tables covering edge cases. All data, including the malformed payloads, is synthetic.

Values are sampled from short lists, so duplicates, ties and exact boundary intervals are common. The data is
skewed: one account holds over a third of the rows.
"""

import json
import random

import pyarrow.parquet as pq

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    make_arrow_table,
    event,
    ms,
    encode_payload,
    make_shop_rows,
)
from visitmart import schemas

UIDS = ["shared"] * 9 + [
    None,
    None,
    "",
    "A1",
    "a1",
    "ü 2",
    "no profile",
    *(f"{n:x}{n}" for n in range(3, 16, 2)),
]
TYPES = ["view"] * 6 + ["buy"] * 4 + ["cart", "Buy", "buy ", None]
CATEGORIES = [
    *(
        "Audio-Gear",
        "audio gear",
        "Footwear",
        "Footwear ",
        "Smart Home 2.0",
        "Tea & Café",
        "ИГРУШКИ",
        "игрушки",
    ),
    *(
        "",
        None,
        "null",
        'Say "hi"',
        "back`tick",
        "a,b;{c}=(d)",
        "Long " * 54,
        "Long " * 54 + "x",
    ),
]
ITEMS = [
    "Lamp-1",
    "LAMP 1",
    "Lamp-2",
    " Lamp-2",
    "Home 2.0-3",
    "Чай-4",
    "it's`5",
    "",
    None,
    "null",
    "Pan " * 68,
]
PRICES = [10, 10, 25, 0, -5, None, 2**31 - 1]
DAYS = [
    "2020-03-30",
    "2020-04-12",
    "2020-04-13",
    "2020-04-19",
    "2020-04-29",
    "2020-04-30",
    "2020-05-04",
]
TIME_OFFSETS_MS = [
    0,
    0,
    -1,
    1,
    MINUTE - 1,
    MINUTE,
    30 * MINUTE,
    30 * MINUTE + 1,
    HOUR + 1,
    90 * MINUTE + 2,
    DAY,
    DAY + 1,
]
INVALID_TIMESTAMPS = [None, None, 1588000000, 978307260000, -3_600_001]
URLS = [
    *(
        "https://www.news.example/a",
        "http://news.example",
        "https://m.news.example/?q=1#x",
        "https://NEWS.EXAMPLE/",
    ),
    *(
        "https://www2.news.example/",
        "http://guest@sport.example:8080/x",
        "https://awww.c.example/",
    ),
    *(
        "https://food.example/go?to=https://www.news.example",
        "https://192.0.2.7/",
        "https://blank.example/",
    ),
    *(
        "https://both.example",
        "https://unlisted.example/",
        "https://www.blog.food.example/",
    ),
    *(
        "https://news.example/two words",
        "www.news.example/",
        "about:blank",
        "not loaded",
        "",
        None,
    ),
]
DOMAINS = [
    *[("news.example", "Local News")] * 2,
    ("sport.example", "SPORT"),
    ("food.example", "Recipes"),
    ("both.example", "Web 2.0 Tools"),
    ("both.example", "Éducation"),
    ("both.example", None),
    ("ac.example", "Do-It-Yourself"),
    ("blank.example", None),
    ("WWW.UNLISTED.EXAMPLE ", "local-news"),
    (None, "Travel"),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"heartbeat",
    b"\x1f\x8b\xff",
    b"[]",
    b"{}",
    b"7",
    b"null",
    b'[{"uid":"a1"},3]',
]
MALFORMED_LINES = [
    "",
    " \t",
    "# rotated",
    "[]",
    "7",
    "{}",
    '{"uid":"a1"} and more',
    '{"uid":"a1","visits":"none"}',
]


def _random_timestamp(rng, days=DAYS):
    return (
        rng.choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.08
        else ms(rng.choice(days)) + rng.choice(TIME_OFFSETS_MS)
    )


def _random_event(rng, timestamp):
    uid, event_type, item, category, price = map(
        rng.choice, (UIDS, TYPES, ITEMS, CATEGORIES, PRICES)
    )
    return event(uid, event_type, item, timestamp, category, price)


def _random_shop_events(rng):
    events = [_random_event(rng, _random_timestamp(rng)) for _ in range(500)]
    events += rng.choices(events, k=40)
    # Add a bot whose burst spans an hour boundary, plus users and items first seen after April.
    events += [
        event("robot", timestamp=ms("2020-04-13 09:59:30") + step * 3000)
        for step in range(45)
    ]
    events += [
        event("late", item_id=item, timestamp=ms("2020-05-02"))
        for item in ("Lamp-1", "Novelty")
    ]
    events += [event("later", "buy", "Novelty", None, "Novelties")]
    # Add a stable baseline of purchases at noon, with one spike and one outage.
    for day in range(12):
        purchase_count = {9: 20, 10: 0}.get(day, 5 + day % 2)
        events += [
            event(None, "buy", timestamp=ms("2020-04-03 12:00") + day * DAY)
        ] * purchase_count
    rng.shuffle(events)
    return events


def _random_weblog(rng):
    visits = [
        {"timestamp": _random_timestamp(rng), "url": rng.choice(URLS)}
        for _ in range(rng.choice([0, 1, 4, 9]))
    ]
    visits += rng.choice([[], [], [None], visits[:2]])
    return {
        "uid": rng.choice([*UIDS, "web only"]),
        "visits": None if rng.random() < 0.05 else visits,
    }


def _line(rng):
    record = {**_random_weblog(rng), "collector": {"uid": "nested"}}
    record.pop(rng.choice(["uid", "visits", *["collector"] * 10]))
    if record.get("visits") and rng.random() < 0.15:
        record["visits"].insert(
            0,
            rng.choice(
                [5, {"timestamp": rng.choice(["unknown", "12", 1.5]), "url": URLS[0]}]
            ),
        )
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    return text[: rng.randrange(len(text))] if rng.random() < 0.1 else text


def _random_event_payload(rng, timestamp):
    fields = _random_event(rng, timestamp)
    if rng.random() < 0.15:
        fields["item_price"] = rng.choice(
            ["10", 9.5, "on request", 2**31, {"item_price": 1}, [1], True]
        )
    if rng.random() < 0.1:
        del fields[rng.choice(list(fields))]
    return {"device": {"uid": "nested"}, **fields} if rng.random() < 0.1 else fields


def _random_batch_message(rng):
    def random_raw_timestamp():
        timestamp = _random_timestamp(rng)
        return rng.choice(
            [timestamp] * 6 + [str(timestamp)] * 3 + ["", "99", "not recorded"]
        )

    events = [
        _random_event_payload(rng, random_raw_timestamp())
        for _ in range(rng.choice([1, 2, 5]))
    ]
    return ms(rng.choice(DAYS)) + rng.choice([0, -1]), (
        events[0] if rng.random() < 0.1 else events
    )


def _random_live_message(rng):
    event_ms = _random_timestamp(
        rng, ["2020-10-24 23:00", "2020-10-25 00:30", "2020-10-26"]
    )
    arrived_ms = max(event_ms or 0, ms("2020-10-24")) + rng.choice(
        [0, 9, 2 * HOUR, 2 * HOUR + 1, -300_000, -300_001, 3 * DAY]
    )
    fields = _random_event_payload(
        rng, rng.choice([event_ms] * 15 + [str(event_ms), 1.5])
    )
    return arrived_ms, [fields] if rng.random() < 0.05 else fields


def _random_topic_rows(rng, make_message, count):
    rows, next_offsets = [], {0: 0, 1: 4090, 7: 2**33}
    for i in range(count):
        arrived_ms, value = make_message(rng)
        value = (
            MALFORMED_PAYLOADS[i // 10 % len(MALFORMED_PAYLOADS)]
            if i % 10 == 0
            else encode_payload(value)
        )
        if i % 37 == 1 and value:
            value = rng.choice([value[:-1], value[: len(value) // 2], value + b"}"])
        partition = rng.choice([0, 0, 1, 7])
        for _ in range(rng.choice([1, 1, 1, 1, 2])):
            rows.append((partition, next_offsets[partition], arrived_ms * 1000, value))
            next_offsets[partition] += rng.choice([1] * 12 + [3, 9000])
    return rows


def build_tables(seed=7):
    rng = random.Random(seed)
    registered_uids = sorted(
        {uid for uid in UIDS if uid not in (None, "no profile")}
    ) + ["idle", "late", "robot"]
    ages = [17, 18, 24, 25, 34, 35, 44, 45, 54, 55, None, 0, -1, 120, 30]
    genders = ["F", "M"] * 3 + ["f", "", None]
    return {
        "client_profiles": [
            (uid, rng.choice(genders), age) for uid, age in zip(registered_uids, ages)
        ],
        "domain_categories": DOMAINS,
        "shop_visits": make_shop_rows(_random_shop_events(rng)),
        "weblogs": [tuple(_random_weblog(rng).values()) for _ in range(150)],
        "weblog_lines": list(
            enumerate(MALFORMED_LINES + [_line(rng) for _ in range(120)])
        ),
        "batch_messages": _random_topic_rows(rng, _random_batch_message, 200),
        "stream_messages": _random_topic_rows(rng, _random_live_message, 700),
    }


def write(data_dir, tables):
    """Write all source tables to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in {
        **schemas.TABLES,
        "shop_visits": schemas.SHOP_DOCUMENT,
    }.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
