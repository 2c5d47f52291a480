"""Tests comparing the CSV and JSON Lines decoders with Python reference parsers. The corrupt files are synthetic."""

import csv
import json
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderstow.schema import ORDER_COLUMNS
from orderstow.sources.landed_csv import decode_csv
from orderstow.sources.landed_json import decode_json, extract_top_level_fields
from orderstow.sources.split_csv import decode_csv_files
from orderstow.sources.tables import read_table
from tests.awkward import EDGE_CASE_TEXTS
from tests.file_models import (
    encode_csv_file,
    parse_csv_records,
    parse_json_object,
    parse_json_records,
)
from tests.support import (
    create_df,
    make_landed_file,
    write_and_list_files,
    order,
    get_query_plan,
    write_tables,
)

NUMBER_TEXTS = [
    "4.0",
    "4.5",
    "4e0",
    "40E-1",
    "-0",
    "04",
    "+4",
    "4.",
    ".4",
    " 4",
    "4\n",
    "4d",
    "0x4",
    "NaN",
    "1e400",
]
NUMBER_TEXTS += ["4,5", "٤", "2147483647", "2147483648", "-2147483648", "-2147483649"]
NUMBER_TEXTS += ["Infinity", "true", "null", '"4"', "[4]", "9" * 50]


def corrupt_text(rng, text, noise_tokens):
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = rng.choice(
            [
                text[:pos] + rng.choice(noise_tokens) + text[pos:],
                text[:pos] + text[pos + 1 :],
            ]
            * 3
            + [text[:pos]]
        )
    return text


def group_by_file(records_df):
    """Map each file ID to its ordered records: an order dict if the record is valid, None if it is malformed."""
    records_by_file = defaultdict(list)
    for row in records_df.orderBy("record_no").collect():
        assert (
            (row.outcome == "bad")
            == (row.reason is not None)
            == (row.raw_text is not None)
        )
        parsed_order = {name: row[name] for name in ORDER_COLUMNS}
        records_by_file[row.file_id] += {
            "blank": [],
            "bad": [None],
            "sound": [parsed_order],
        }[row.outcome]
    return dict(records_by_file)


def create_csv_files_df(spark, bodies):
    return create_df(
        spark,
        "csv_files",
        [make_landed_file(file_id, body) for file_id, body in enumerate(bodies)],
    )


def create_json_lines_df(spark, lines):
    return create_df(
        spark,
        "json_lines",
        [make_landed_file(i, line, line_id=i) for i, line in enumerate(lines)],
    )


def make_csv_samples():
    rng = random.Random(2)
    bodies = ["", "\ufeff", "\n\r\n", "header only", '"cut header']
    bodies += ["\ufeff" + encode_csv_file([order()], quoting=csv.QUOTE_ALL)]
    bodies += [
        "\n\n" + encode_csv_file([order(1), order(2)], "\r\n\r\n").rstrip(),
        encode_csv_file([order()]) + '""\n \n',
    ]
    for text in NUMBER_TEXTS:
        bodies.append(
            encode_csv_file(
                [
                    order(quantity=text),
                    order(customer_rating=text),
                    order(unit_price=text),
                ]
            )
        )
    for _ in range(1500):
        orders = [
            order(
                n,
                customer_name=rng.choice(EDGE_CASE_TEXTS),
                customer_review=rng.choice(EDGE_CASE_TEXTS),
            )
            for n in range(3)
        ]
        body = encode_csv_file(
            orders,
            rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        bodies.append(
            corrupt_text(rng, body, ['"', '""', ",", "\n", "\r", "\r\n", "\\"])
        )
    return bodies


def test_csv_decoder_matches_reference_parser(spark):
    bodies = make_csv_samples()
    records_by_file = group_by_file(decode_csv(create_csv_files_df(spark, bodies)))
    for file_id, body in enumerate(bodies):
        assert records_by_file[file_id] == parse_csv_records(body), body


@pytest.mark.parametrize(
    "range_bytes, samples", [(1, 12), (7, 60), (150, 900), (10**6, 900)]
)
def test_csv_files_on_disk_match_reference_parser_for_any_split_size(
    spark, tmp_path, range_bytes, samples
):
    bodies = [
        *make_csv_samples()[:samples],
        encode_csv_file([order(customer_review='a "quote",\r\n\n' * 300), order(2)]),
    ]
    bodies += [
        encode_csv_file([order(order_id="\ufeffmark")] * 2),
        '\ufeff\n\ufeff"h"\na',
        "\r\r\nh\n",
        'h\n"a"\r',
    ]
    bodies += ["h\n" + "".join(chars) for chars in product('a",\r\n', repeat=4)]
    records_by_file = group_by_file(
        decode_csv_files(
            write_and_list_files(spark, tmp_path, [body.encode() for body in bodies]),
            range_bytes,
        )
    )
    for file_id, body in enumerate(bodies):
        assert records_by_file[file_id] == parse_csv_records(body), body


def make_json_samples():
    rng, line = random.Random(3), json.dumps(order())
    lines = [
        "",
        " \t\r",
        " ",
        "null",
        "4",
        '"text"',
        "{}",
        f"[{line}]",
        f" {line}\r",
        "\ufeff" + line,
    ]
    lines += [
        line + suffix
        for suffix in (
            " x",
            line,
            ",",
            "," + line,
            "]",
            "]}",
            ',{"closing":0}]}',
            ',"',
            "// note",
        )
    ]
    lines += [
        line.replace('"', "'"),
        line.replace('"city"', '"City"'),
        line.replace('"city"', '"\\u0063ity"'),
    ]
    extra_fields = [
        f'"{name}":{text}'
        for name in ("quantity", "unit_price", "city", "extra")
        for text in NUMBER_TEXTS
    ]
    extra_fields += [
        '"city":1,"city":"a\\/b"',
        '"extra":{"city":1,"city":2}',
        '"customer_review":"x\\q,"b":1',
        '"":0',
        "",
    ]
    extra_fields += [
        '"~city":"x"',
        '"closing":0',
        '"unparsed":"x"',
        '"extra":"\t"',
        '"extra":["\\x"]',
    ]
    extra_fields += ['"unit_price":-0.0']
    lines += [f"{line[:-1]},{field}}}" for field in extra_fields]
    for _ in range(3000):
        record = order(
            customer_review=rng.choice(EDGE_CASE_TEXTS),
            extra=rng.choice([None, True, [1, {"a": "]"}], {"city": 2}]),
        )
        lines.append(
            corrupt_text(
                rng, json.dumps(record, ensure_ascii=False), list('"\\,:{}[] 0e.-')
            )
        )
    return lines


def test_json_decoder_matches_stdlib_parser(spark):
    lines = make_json_samples()
    records_by_file = group_by_file(decode_json(create_json_lines_df(spark, lines)))
    for file_id, line in enumerate(lines):
        assert records_by_file[file_id] == parse_json_records(line), line


def test_json_field_types_match_stdlib_parser(spark):
    type_names = {
        str: "string",
        int: "integer",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    lines = make_json_samples()
    expected = [
        (line_id, key, "null" if value is None else type_names[type(value)])
        for line_id, line in enumerate(lines)
        for key, value in (parse_json_object(line) or {}).items()
    ]
    fields_df = extract_top_level_fields(create_json_lines_df(spark, lines)).select(
        "line_id", "field_name", "json_type"
    )
    assert Counter(map(tuple, fields_df.collect())) == Counter(expected)


@pytest.mark.parametrize("text", ["Electronics", 'a "b"/é'])
def test_text_prefilter_skips_other_records_and_keeps_matches_regardless_of_escaping(
    spark, text
):
    matching_order = order(1, product_category=text)
    other_order = order(2, product_category="Books")
    unicode_escaped = "".join(f"\\u{ord(character):04x}" for character in text)
    lines = [
        json.dumps(matching_order, ensure_ascii=False),
        json.dumps(matching_order).replace("/", "\\/"),
    ]
    lines += [
        json.dumps(matching_order).replace(json.dumps(text), f'"{unicode_escaped}"'),
        json.dumps(other_order),
    ]
    assert group_by_file(
        decode_json(create_json_lines_df(spark, lines), mentioning=text)
    ) == dict.fromkeys(range(3), [matching_order])
    assert group_by_file(
        decode_csv(
            create_csv_files_df(
                spark, [encode_csv_file([other_order, matching_order])]
            ),
            mentioning=text,
        )
    ) == {0: [matching_order]}


def test_large_csv_file_is_balanced_across_partitions(spark, tmp_path, many_partitions):
    rng = random.Random(8)
    orders = [
        order(number, customer_review=rng.randbytes(200).hex())
        for number in range(8_000)
    ]
    data_dir = write_tables(
        tmp_path, {"csv_files": [make_landed_file(1, encode_csv_file(orders))]}
    )
    records_df = decode_csv(read_table(spark, data_dir, "csv_files"))
    assert group_by_file(records_df) == {1: orders}
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * len(orders) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_very_long_fields_are_not_truncated(spark):
    long_order = order(customer_review='a "quote",\r\n\\ ' * 200_000)
    csv_body = encode_csv_file([long_order])
    json_line = json.dumps(long_order)
    assert group_by_file(
        decode_csv(create_csv_files_df(spark, [csv_body, csv_body[:-5]]))
    ) == {0: [long_order], 1: [None]}
    assert group_by_file(
        decode_json(create_json_lines_df(spark, [json_line, json_line[:-5]]))
    ) == {0: [long_order], 1: [None]}


def test_reason_reports_first_validation_error(spark):
    body = encode_csv_file(
        [
            order(city=None, postal_code=None),
            order(quantity=1.5),
            order(unit_price="ten"),
        ]
    )
    records_df = decode_csv(
        create_csv_files_df(spark, [body + "a,b\n" + "," * 30 + '\nx"y\nrest\n'])
    )
    assert [
        row.reason
        for row in records_df.filter("outcome = 'bad'").orderBy("record_no").collect()
    ] == [
        "city is missing",
        "quantity is not a 32-bit integer",
        "unit_price is not a number",
        "too few fields",
        "too many fields",
        "misplaced or unclosed quote",
    ]


@pytest.mark.parametrize(
    "table, decode, costly",
    [("csv_files", decode_csv, "split("), ("json_lines", decode_json, "from_json(")],
)
def test_text_is_parsed_once_without_python_udfs(
    spark, small_dir, table, decode, costly
):
    plan = get_query_plan(
        decode(read_table(spark, small_dir, table)).filter(
            "outcome = 'sound' AND city = 'Lyon'"
        )
    )
    assert plan.count(costly) == 1 and "Python" not in plan and "Arrow" not in plan
