"""Tests for column expressions. The malformed timestamps, amounts, URLs and JSON are synthetic test data."""

import json
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql.functions import array, col, lit, split, struct, when

from footfall.functions.amounts import (
    TOTAL_TYPE,
    format_amount,
    format_average,
    format_plain,
    to_amount,
)
from footfall.functions.draws import sample_int, sample_bernoulli, sample_choice
from footfall.functions.records import number_text, parse_record, string_value
from footfall.functions.times import (
    to_epoch_seconds,
    format_time,
    hour_start,
    resolve_load_time,
    parse_time,
    add_seconds,
    week_start,
)
from footfall.functions.urls import (
    decode_form_value,
    extract_query_param,
    url_hash,
    url_section,
)
from tests.support import evaluate, collect_sorted


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid_inputs = [
        *(
            None,
            "",
            "junk",
            "2025-09-15",
            "2025-09-15 10:00",
            "2025-09-15T10:00:00",
            "25-09-15 10:00:00",
        ),
        *(
            " 2025-09-15 10:00:00",
            "2025-09-15 10:00:00\n",
            "2025-09-15  10:00:00",
            "2025-09-15 10:00:00.5",
        ),
        *(
            "2025-09-15 10:00:00Z",
            "0000-01-01 00:00:00",
            "2025-02-29 00:00:00",
            "2025-13-01 00:00:00",
        ),
        *(
            "2025-09-15 24:00:00",
            "2025-09-15 23:60:00",
            "2025-09-15 23:59:60",
            "2025-009-15 1:1:1",
            "2025-٩-15 1:1:1",
        ),
    ]
    valid_cases = {
        "2025-9-3 7:5:9": "2025-09-03 07:05:09",
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
        "0001-1-1 0:0:0": "0001-01-01 00:00:00",
        "1582-10-10 00:00:00": "1582-10-10 00:00:00",
    }
    assert_maps(
        spark,
        lambda text: format_time(parse_time(text)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    def derive_time_fields(text):
        timestamp = parse_time(text)
        earlier = add_seconds(timestamp, -3600)
        return struct(
            format_time(timestamp),
            hour_start(timestamp),
            week_start(timestamp),
            earlier,
            to_epoch_seconds(timestamp),
        )

    [row] = evaluate(spark, derive_time_fields, ["2025-10-05 02:30:00"])
    epoch_seconds = datetime(2025, 10, 5, 2, 30, tzinfo=timezone.utc).timestamp()
    hour_before = datetime(2025, 10, 5, 1, 30)
    assert tuple(row) == (
        "2025-10-05 02:30:00",
        datetime(2025, 10, 5, 2),
        date(2025, 9, 29),
        hour_before,
        epoch_seconds,
    )


def test_load_time_defaults_to_now_truncated_to_seconds(spark):
    [load_time] = spark.range(1).select(resolve_load_time()).first()
    assert load_time.microsecond == 0
    assert (
        0
        <= (
            datetime.now(timezone.utc) - load_time.replace(tzinfo=timezone.utc)
        ).total_seconds()
        < 60
    )


def test_to_amount_accepts_only_decimal_numbers_below_1e18(spark):
    valid_cases = {
        **{
            "12.5": "12.5",
            "1e2": "100",
            ".5": "0.5",
            "5.": "5",
            "+3": "3",
            "5.E-1": "0.5",
        },
        **{" 7\t": "7", "\v\f7\r\n": "7"},
        **{
            "0.0000005": "0.000001",
            "-0.0000005": "-0.000001",
            "0.00000049": "0",
            "9" * 18: "9" * 18,
        },
        **{
            "0e99": "0",
            "1e-999999999": "0",
            "1e-" + "9" * 400: "0",
            "0" * 60 + "1": "1",
            "1." + "3" * 60: "1.333333",
        },
        **{"0." + "0" * 50 + "1e51": "1", "1" + "0" * 50 + "e-49": "10"},
        **{"9" * 18 + ".9999999": "1e18", "-09." + "9" * 30 + "e17": "-1e18"},
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1A",
        "1 0",
        "\xa07",
        "٧",
        "\x007",
    ]
    too_large = [
        "1e18",
        "-1" + "0" * 18,
        "1e40",
        "1e2147483647",
        "9" * 60,
        "9e18",
        f"{10**18}.0000001",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs + too_large)
    assert_maps(spark, to_amount, expected)


def test_to_amount_matches_decimal_half_up_rounding(spark):
    rng = random.Random(3)
    texts = [
        f"{rng.randint(-(10**9), 10**9)}.{rng.randint(0, 10**8)}e{rng.randint(-20, 8)}"
        for _ in range(500)
    ]
    assert evaluate(spark, to_amount, texts) == [
        Decimal(t).quantize(Decimal("1e-6"), ROUND_HALF_UP) for t in texts
    ]


def test_to_amount_accepts_numeric_columns(spark):
    row = (
        spark.range(1)
        .select(*(to_amount(lit(value)) for value in (3, 1.5e10, float("nan"))))
        .first()
    )
    assert tuple(row) == (3, 15_000_000_000, None)


def test_format_amount_omits_decimals_only_for_exact_integers(spark):
    cases = {
        "1770": "1770",
        "1234.5": "1234.50",
        "1.005": "1.01",
        "199.999": "200.00",
        "-0.004": "0.00",
        "-0": "0",
    }
    assert_maps(
        spark,
        lambda text: format_amount(to_amount(text)),
        cases | {"-1.005": "-1.01", "x": None},
    )


def test_format_plain_strips_only_trailing_fractional_zeros(spark):
    cases = {
        "1700": "1700",
        "0": "0",
        "-10.50": "-10.5",
        "0.000001": "0.000001",
        "1e17": "1" + "0" * 17,
    }
    assert_maps(spark, lambda text: format_plain(to_amount(text)), cases)


def test_format_average_avoids_double_rounding(spark):
    def format_expected(text):
        amount, count = text.split("/")
        average = Fraction(amount) / int(count)
        cents = int(average * 100 + Fraction(1, 2))
        return (
            str(average)
            if average.denominator == 1
            else f"{cents // 100}.{cents % 100:02d}"
        )

    def average_expr(text):
        return format_average(
            split(text, "/")[0].cast(TOTAL_TYPE), split(text, "/")[1].cast("bigint")
        )

    cases = [
        "400/2",
        "1770/8",
        "0.049999/10",
        "0.05/10",
        "600.000001/3",
        "599.999999/3",
        f"{10**29 + 1}/{10**12}",
    ]
    assert_maps(spark, average_expr, {text: format_expected(text) for text in cases})


def test_hashes_and_parses_raw_urls(spark):
    assert evaluate(spark, url_hash, ["/home"]) == ["4858dab5b4ac16ad2b7d274698c2532a"]
    section_cases = {
        "/": "",
        "/Item/1": "item",
        "/find?a=/b": "find",
        "/a #x": "a ",
        "//x": "",
        "item/1": None,
        "": None,
    }
    assert_maps(spark, url_section, section_cases)
    query_param_cases = {
        "/?text=a&text=b": "a",
        "/?context=a&text=b=c#d": "b=c",
        "/?a#&text=b": "",
        "/text=a": "",
    }
    assert_maps(spark, lambda url: extract_query_param(url, "text"), query_param_cases)


def test_decode_form_value_decodes_once_and_returns_null_if_malformed(spark):
    valid_cases = {
        "a+b%2Bc": "a b+c",
        "%2541": "%41",
        "%d1%8f я": "я я",
        "%EF%BF%BD": "�",
        "�": "�",
    }
    invalid_inputs = [
        "100%",
        "%4",
        "%+1",
        "%-0",
        "%zz",
        "%FF",
        "%D1",
        "%D1x",
        "%C0%80",
        "%ED%A0%80",
        "%D1%EF%BF%BD",
    ]
    assert_maps(spark, decode_form_value, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_record_matches_strict_json_parser(spark):
    class Number(str):
        pass

    def parse_expected(payload):
        try:
            record = json.loads(
                payload,
                parse_int=Number,
                parse_float=Number,
                parse_constant=lambda name: int(name),
            )
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        return [
            record.get(key) if type(record.get(key)) is value_type else None
            for key in "ab"
            for value_type in (str, Number)
        ]

    def extract_fields(payload):
        record = parse_record(payload, ["a", "b"])
        values = (
            extract(record[key])
            for key in "ab"
            for extract in (string_value, number_text)
        )
        return when(record.isNotNull(), array(*values))

    seed_payloads = [
        '{"a": 12345678901234567.123456789, "b": "5"}',
        ' {"a": -1.5e-7, "x": [1, {"a": "deep"}, null], "b": "q\\"\\\\|"}\n',
        '{"a": "first", "a": 2, "b": 1, "b": null, "A": 3, "end": true}',
        '{"\\u0061": "\\u044f", "b": true}',
        *(
            '{"a": "", "b": "|"}',
            '{"a": [1], "b": {"c": "|"}}',
            "{}",
            "[]",
            '[{"a": 1}]',
            "null",
            "5",
            '"a"',
            "",
        ),
        *(
            '{"a": 1}, {"end": true}]',
            '{"a": 1}]',
            '{"a": 1} {"a": 2}',
            "{1: 2}",
            '{"a": NaN}',
            '{"a": "\\1}',
        ),
    ]
    large_payloads = [
        json.dumps({"a": 'я"' * 50_000}),
        f'{{"b": {"9" * 5000}, "x": {"[" * 300}{"]" * 300}}}',
    ]
    rng = random.Random(5)
    payloads = seed_payloads + large_payloads
    for _ in range(4000):
        text = rng.choice(seed_payloads[:6])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(["", *"{}[]\",:\\'01-+.e| \t"])
                + text[position + rng.randint(0, 2) :]
            )
        payloads.append(text)
    assert_maps(
        spark,
        extract_fields,
        {payload: parse_expected(payload) for payload in payloads},
    )


def test_samples_cover_full_range_and_are_independent_of_partitioning(spark):
    def collect_samples(num_partitions):
        key = col("id")
        values = (
            sample_int(key, "a", -2, 3),
            sample_choice(key, "b", "xyz"),
            sample_bernoulli(key, "c", 0.25),
        )
        return collect_sorted(
            spark.range(0, 4000, 1, num_partitions).select(key, *values)
        )

    rows = collect_samples(1)
    assert rows == collect_samples(7)
    assert {row[1:3] for row in rows} == {
        (number, letter) for number in range(-2, 4) for letter in "xyz"
    }
    assert 900 < sum(row[3] for row in rows) < 1100
