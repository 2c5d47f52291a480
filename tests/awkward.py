"""Small edge-case tables, each skewed with a third of its rows on one key. All data and corruption is synthetic."""

import json
import random
from datetime import datetime, timedelta

from orderstow.schema import ORDER_COLUMNS
from orderstow.sources.vocabulary import STANDARD_VOCABULARY
from tests.file_models import avro_file, make_evolved_schema, encode_csv_file
from tests.support import INF, NAN, make_landed_file, make_message, order, result, run

EDGE_CASE_TEXTS = [
    "",
    " ",
    " outer spaces ",
    "NA",
    "NaN",
    "null",
    "\\N",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\",
    '\\"',
    "two\nlines",
    "crlf\r\nlines",
    "lone\rreturn",
    "\n",
    "# hash",
    "tab\t",
    'nul\0"',
    "\ufeffmark",
    "café",
    "cafe\u0301",
    "\U0001f600\u2028",
    "～",
    "it's ${spark.master}",
    "007",
    "1E1234",
]
CATEGORIES = ["Electronics", "electronics", "Electronics ", "Books", "Toys"]
CATEGORIES += ["Home/Garden: 50%", "", "007", "a%41", "~x"]
DATES = [
    "2024-01-01T00:00:00",
    "2024-04-01T00:00:00",
    "2023-02-29T10:00:00",
    "2024-03-10T02:30:00",
    "soon",
    "",
]


def build_edge_case_tables():
    rng = random.Random(7)
    return {
        "shop_orders": [_make_order(rng, order_no) for order_no in range(300)],
        "order_feed": _make_order_feed(rng),
        **_make_landed_files(rng),
        **_make_benchmark_tables(rng),
        "export_files": _make_export_files(rng),
        "value_lists": _make_value_lists(),
        "scan_filters": _make_filters(),
        "documents": [
            {"doc_id": n, "text": text, "lang": "en", "n_chars": len(text)}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_order(rng, order_no):
    return order(
        order_no,
        customer_id=f"CUST-{_skewed_choice(rng, range(40)):08d}",
        customer_name=rng.choice(EDGE_CASE_TEXTS),
        order_date=_skewed_choice(rng, DATES),
        product_id=f"PROD-{_skewed_choice(rng, range(30)):06d}",
        product_category=_skewed_choice(rng, CATEGORIES),
        quantity=rng.choice([1, 1, 2, 3, 10, 0, -1, 2**31 - 1]),
        unit_price=rng.choice([5.0, 10.25, 500.0, 301.5, 0.0, -0.0, 10.25, NAN]),
        total_price=rng.choice(
            [10.25, 20.5, 19.99, -7.5, 1.005, 0.125, 0.0, 4321.0, NAN]
        ),
        city=rng.choice(["Lyon", "Paris", "Tokyo", "lyon", "\U0001f600", "～"]),
        postal_code=rng.choice(["004512", "1E1234", "-12", "12.", "AB12CD"]),
        order_status=rng.choice(["Shipped", "Cancelled", "Lost"]),
        customer_rating=rng.choice([None, 1, 4, 5]),
        customer_review=(
            'long, "quoted"\n' * 3000
            if order_no == 5
            else rng.choice([None, *EDGE_CASE_TEXTS])
        ),
    )


def _make_order_feed(rng):
    messages = []
    for message_id in range(400):
        payload = _make_order(rng, 250 + _skewed_choice(rng, range(100)))
        payload["customer_rating"] = rng.choice(
            [None, NAN, 4.0, 4.5, -0.9, 2147483647.5, 2147483648.0, INF]
        )
        if rng.random() < 0.25:
            payload[
                rng.choice(
                    [*ORDER_COLUMNS, "order_id", "product_category", "order_status"]
                )
            ] = None
        if rng.random() < 0.05:
            payload["product_id"] = "PROD-000001\n"
        changed_hour = rng.randrange(0, 200, 12)
        messages.append(
            make_message(
                message_id,
                0,
                changed_hour,
                changed_hour + rng.choice([0, 0, 24, 25, 400]),
                **payload,
            )
        )
    feed = messages + messages[:30] + [messages[7]] * 200
    rng.shuffle(feed)
    return feed


def _make_landed_files(rng):
    def make_batch():
        order_numbers = [
            270 + _skewed_choice(rng, range(60)) for _ in range(rng.randrange(12))
        ]
        return [_make_order(rng, order_no) for order_no in order_numbers]

    csv_bodies = [
        encode_csv_file(make_batch(), rng.choice(["\n", "\r\n"])) for _ in range(12)
    ]
    csv_bodies += [
        "",
        "\ufeff" + csv_bodies[0],
        csv_bodies[1] * 2,
        csv_bodies[2] + 'cut,"here\n',
        "a,b\n1,2\n",
    ]
    json_bodies = [json.dumps(row) for _ in range(12) for row in make_batch()]
    json_bodies += [
        "",
        " \t",
        "null",
        "[]",
        "{}",
        json_bodies[0][:-9],
        json_bodies[1] + " x",
    ]
    json_bodies += ['{"a":1,"a":2.0,"b":{"c":[]}}']
    old_schema = make_evolved_schema(drop=["customer_review"])
    new_schema = make_evolved_schema(extra=[("channel", ["null", "string"])])
    schemas = [None, old_schema, new_schema]
    codecs = ["null", "deflate"]
    avro_bodies = [
        avro_file(make_batch(), rng.choice(schemas), rng.choice(codecs))
        for _ in range(12)
    ]
    avro_bodies += [b"", avro_file([]), avro_file([order(1)] * 7)[:-20]]
    avro_bodies += [avro_file(make_batch(), make_evolved_schema(drop=["city"]))]
    return {
        "csv_files": [
            make_landed_file(n, body, n % 3 * 24) for n, body in enumerate(csv_bodies)
        ],
        "json_lines": [
            make_landed_file(n % 9, body, n % 3 * 24, line_id=n)
            for n, body in enumerate(json_bodies)
        ],
        "avro_files": [
            make_landed_file(n, body, n % 3 * 24) for n, body in enumerate(avro_bodies)
        ],
    }


def _make_benchmark_tables(rng):
    runs = [
        run(
            run_id,
            test_type=_skewed_choice(rng, ["quick", "full", "../odd type"]),
            machine="lonely" if run_id == 3 else _skewed_choice(rng, ["rig", "Rig"]),
            finished_at=datetime(2024, 9, 1)
            + timedelta(days=_skewed_choice(rng, range(60))),
            record_count=_skewed_choice(rng, [1_000_000, 5_000_000, 0, -5]),
        )
        for run_id in range(240)
    ]
    metric_values = [
        1.0,
        1.0,
        1.5,
        2.0,
        2.0,
        3.0,
        4.5,
        9.0,
        0.125,
        0.0,
        -1.0,
        None,
        NAN,
        INF,
    ]
    results = [
        result(run_id, format_name, *(rng.choice(metric_values) for _ in range(5)))
        for run_id in range(2, 250)
        for format_name in ["Parquet", "Avro", "CSV", "JSON", "ORC", "parquet"]
        if rng.random() < 0.7
    ]
    return {
        "bench_runs": runs,
        "bench_results": results + results[:40] + results[9:10] * 500,
    }


def _make_export_files(rng):
    file_entries = [
        {
            "export_id": _skewed_choice(rng, range(12)),
            "folder": rng.choice(["parquet", "avro", "csv", "CSV", "orc"]),
            "file_name": rng.choice(
                ["part-0", "part-1", "Part-1", "", "_SUCCESS", ".part-0.crc"]
            ),
            "size_bytes": rng.choice([None, 0, 17, 2**40]),
            "listed_at": datetime(2024, 5, rng.randint(1, 2)),
        }
        for _ in range(400)
    ]
    return [*file_entries, file_entries[0] | {"export_id": 99, "file_name": "_SUCCESS"}]


def _make_value_lists():
    entries = [
        (name, None, value)
        for name, values in STANDARD_VOCABULARY.values.items()
        for value in values
    ]
    for name, values_by_parent in STANDARD_VOCABULARY.children.items():
        entries += [
            (name, parent, value)
            for parent, values in values_by_parent.items()
            for value in values
        ]
    entries += [
        ("country", None, "France"),
        ("country", None, "Land without cities"),
        ("city", None, "Orphan"),
        ("city", "Unlisted land", "Nowhere"),
        ("city", "Japan", "Lyon"),
        ("payment_method", "ignored", 'it\'s "odd", \\ ${x} é'),
        ("colour", None, "blue"),
    ]
    return [
        dict(zip(("entry_id", "list_name", "parent_value", "list_value"), (n, *e)))
        for n, e in enumerate(entries)
    ]


def _make_filters():
    single_conditions = [
        *(
            ("total_price", comparison, ["10.25"])
            for comparison in ("=", "==", "!=", "<", "<=", ">", ">=")
        ),
        *(
            ("total_price", comparison, ["4", "1.025e1"])
            for comparison in ("in", "not in")
        ),
        *(
            ("customer_rating", comparison, ["4", "1.025e1"])
            for comparison in ("in", "not in")
        ),
        *(("customer_review", comparison, []) for comparison in ("in", "not in", "=")),
        ("customer_review", "in", EDGE_CASE_TEXTS),
        ("customer_review", "!=", [""]),
        ("city", ">", ["～"]),
        ("quantity", "<", ["2.5"]),
        ("quantity", "<", ["1e999"]),
        *(
            ("quantity", "=", [text])
            for text in ("01", "+1", "1.", " 1", "1\n", "NaN", "١", None)
        ),
        ("city", "in", ["Lyon", None]),
        ("City", "=", ["Lyon"]),
        ("city", "IN", ["Lyon"]),
        ("city", "=", ["Lyon", "Paris"]),
    ]
    conditions = [
        (filter_id, 1, *condition)
        for filter_id, condition in enumerate(single_conditions)
    ]
    conditions += [
        (100, 1, "city", "=", ["Lyon"]),
        (100, 1, "unit_price", "not in", ["5"]),
        (100, 7, "quantity", ">=", ["3"]),
        (101, 1, "city", "=", ["Lyon"]),
        (101, 2, "warehouse", "=", ["north"]),
    ]
    return [
        dict(
            zip(("filter_id", "branch_no", "field_name", "comparison", "operands"), row)
        )
        for row in conditions
    ]
