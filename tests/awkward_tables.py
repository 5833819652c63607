"""Small input tables of edge cases. All data is synthetic, including the malformed CSV and SQL-like IDs."""

import random
from datetime import date, datetime, timedelta

from shelfrank.schemas import RUN_INPUT_SCHEMAS

ADVERTISERS = (
    ["A"] * 8
    + ["B"] * 3
    + ["C", "a", "A ", " b", "", "NA", "#1", "É", "é", "' OR '1'='1", "%", None]
)
EDGE_CASE_PRODUCTS = [
    *[
        "001005",
        "47e210",
        "NA",
        "null",
        "",
        " ",
        " p1",
        "p1 ",
        "P1",
        "a,b",
        '"',
        '15"',
        '""',
        "back\\",
        '\\"',
    ],
    *[
        "line\nbreak",
        "carriage\rreturn",
        "both\r\nends",
        "abc123\n",
        "tab\t",
        "café",
        "cafe\u0301",
    ],
    *["\uff5e", "\U0001f600", "\U0001f600" * 255, "x" * 255, "x" * 256, None],
]
PRODUCTS = [f"p{number:05d}" for number in range(25)] + EDGE_CASE_PRODUCTS
EVENT_TYPES = (
    ["impression"] * 12 + ["click"] * 4 + ["Click", "click ", "view", "", None]
)
MODELS = ["top_products"] * 8 + ["top_ctr"] * 8 + ["top_CTR", "", None]
EDGE_CASE_DATES = [None, None, date(1969, 12, 31), date(2099, 12, 31)]
EDGE_CASE_RANKINGS = [None, 0, -3, 21, 33, 1000, 2**31 - 1, -(2**31)]
DATE_STRINGS = [
    *[
        "2023-05-02 10:11:12",
        "2023-05-03T23:59:59",
        "2023-05-04 24:00:00",
        "2023-05-04 10:11",
        "2023-02-30",
    ],
    *[
        "2023-5-7",
        "2023-05",
        "31/05/2023",
        " 2023-05-06",
        "2023-05-06 ",
        "0000-01-01",
        "date",
        "",
    ],
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    views = [_generate_event(rng, typed=False) for _ in range(2500)] + [
        (None, None, None)
    ]
    ads = [_generate_event(rng) for _ in range(4000)] + [(None, None, None, None)]
    ads += [("A", "p00001", "click", date(2023, 5, 30))] * 40
    stored_rows = _lists(
        rng, [date(2023, 5, day) for day in (5, 6, 20, 23, 24, 28, 30, 31)] + [None]
    )
    staged_rows = [
        row
        for row in _lists(rng, [date(2023, 5, 30), date(2023, 6, 1)])
        if None not in row
    ]
    unchanged_rows = [(date(2023, 5, 30), "steady", "p00001", 1, "top_ctr")]
    requests = [_generate_request(rng, request_id) for request_id in range(400)]
    return {
        "advertiser_ids": [
            (name,)
            for name in [
                "A",
                "B",
                "B",
                "",
                " ",
                "NA",
                "#1",
                "É",
                "silent",
                "undated",
                None,
            ]
        ],
        "product_views": views
        + [("undated", "p00002", None), ("undated", "p00001", None)],
        "ads_views": ads,
        "late_events": [_generate_late_event(rng) for _ in range(500)],
        "csv_objects": _generate_uploads(rng),
        "recommendations": stored_rows + unchanged_rows,
        "staging_recommendations": staged_rows + unchanged_rows,
        "best_picks": [("A", None, "top_CTR"), ("gone", "p00003", "top_product")],
        "api_requests": requests + rng.sample(requests, 40),
    }


def _generate_event(rng, typed=True):
    day_offset = rng.choice(
        [-27, -26, -1, 0, 1, 7, 16, 17, 20, 23, 24, 28, 29, 30, 31, 32, 37, 38]
    )
    event_date = (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.04
        else date(2023, 5, 1) + timedelta(day_offset)
    )
    product = rng.choice(PRODUCTS[:4] if rng.random() < 0.2 else PRODUCTS)
    return (
        rng.choice(ADVERTISERS),
        product,
        *([rng.choice(EVENT_TYPES)] if typed else []),
        event_date,
    )


def _generate_late_event(rng):
    advertiser, product, event_type, event_date = _generate_event(rng)
    received_at = datetime(2023, 6, 1) + timedelta(
        hours=rng.choice([0, rng.randint(-300, 300)])
    )
    return (
        advertiser,
        product,
        rng.choice([event_type, "view"]),
        event_date,
        received_at,
    )


def _lists(rng, dates):
    rows = []
    for day in dates:
        for advertiser, model in dict.fromkeys(
            (rng.choice(ADVERTISERS), rng.choice(MODELS)) for _ in range(16)
        ):
            corruption_rate = rng.choice([0, 0, 0.15])
            for rank, product in enumerate(
                rng.sample(PRODUCTS, rng.choice([1, 5, 20, 20, 22])), 1
            ):
                if rng.random() < corruption_rate:
                    rows.append(
                        (day, advertiser, product, rng.choice([rank, rank + 1]), model)
                    )
                ranking = (
                    rng.choice([*EDGE_CASE_RANKINGS, 1, 2])
                    if rng.random() < corruption_rate
                    else rank
                )
                rows.append((day, advertiser, product, ranking, model))
    return rows


def _generate_request(rng, request_id):
    # 02:30 on 12 March falls in the daylight saving gap of the test time zone.
    base_times = [
        datetime(2023, 3, 12, 2, 30),
        *(datetime(2023, 5, 1, 3) + timedelta(days) for days in (5, 24, 30, 31)),
    ]
    requested_at = rng.choice(base_times) + timedelta(
        minutes=30 * rng.randint(-6, 6), microseconds=rng.choice([0, 0, 1, -1])
    )
    endpoint = rng.choice(
        ["recommendations"] * 4 + ["history", "history", "stats", "other"]
    )
    return (
        request_id,
        requested_at,
        endpoint,
        rng.choice([*ADVERTISERS, "unknown"]),
        rng.choice(MODELS),
    )


def _generate_uploads(rng):
    files = [
        ("advertiser_ids", 'advertiser_id\nA\nB\nB\n""\n\nNA\n'),
        ("advertiser_ids", "date,advertiser_id\nx,É"),
    ]
    files += [
        (name, _generate_csv_body(rng, name))
        for name in ("product_views", "ads_views")
        for _ in range(12)
    ]
    files += [
        ("ads_views", ""),
        ("ads_views", ""),
        ("ads_views", "\nA,p1,click,2023-05-02\n"),
        ("ads_views", "advertiser_id,product_id,type,date"),
        ("ads_views", "advertiser_id,product_id,date\nA,p1,2023-05-02\nA,p1,never\n"),
        ("product_views", "advertiser_id,product_id,day\r\n"),
        ("orders", "id,date\n1,2023-05-02\n2,never\n3\n"),
        files[2],
        ("ads_views", files[2][1]),
    ]
    return [
        (
            f"uploads/{rng.choice('aZé')}{index}.csv",
            dataset,
            datetime(2023, 5, 1) + timedelta(hours=index),
            body,
        )
        for index, (dataset, body) in enumerate(files)
    ]


def _generate_csv_body(rng, dataset):
    columns = RUN_INPUT_SCHEMAS[dataset].names
    header = rng.sample(columns, len(columns))
    header = (
        rng.choice([[], [""]])
        + header
        + rng.choice([[], ["placement" if "type" in header else "type"]])
    )
    lines = [header]
    for index in range(60):
        advertiser, product, event_type, event_date = _generate_event(rng)
        values = {
            "advertiser_id": advertiser,
            "product_id": product,
            "type": event_type,
            "date": event_date,
            "": index,
        }
        if rng.random() < 0.2:
            values["date"] = rng.choice(DATE_STRINGS)
        fields = [
            str(values.get(name) or "").replace("\n", "").replace("\r", "")
            for name in header
        ]
        lines.append(
            rng.choice([fields] * 20 + [fields[1:], [*fields, ""], header, []])
        )
    line_end = rng.choice(["\n", "\r\n"])
    text = line_end.join(
        ",".join(_format_csv_field(rng, field) for field in line) for line in lines
    )
    return text + rng.choice(["", line_end])


def _format_csv_field(rng, text):
    if "," in text or '"' in text or rng.random() < 0.05:
        return '"' + text.replace('"', '""') + '"'
    return text
