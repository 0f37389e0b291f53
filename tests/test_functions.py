"""Boundary value tests for column expressions. All malformed inputs are synthetic."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from claimflow.functions import claims, dates, keys, money, text
from tests.rows import frame, values


def evaluate(spark, column_fn, dtype, inputs):
    df = frame(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn("value")).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parse_id_accepts_only_signed_64_bit_integers(session):
    valid = {" 12 ": 12, "+007": 7, "-3": -3, "\t5\n": 5, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        [str(2**63), "12.7", "1e3", "1 2", "\x015", "\xa05", "١٢", "+", "", None]
    )
    assert (
        evaluate(session, text.parse_id, "string", valid | invalid) == valid | invalid
    )


def test_parse_timestamp_accepts_only_supported_formats(session):
    valid = {
        "2024-03-05": datetime(2024, 3, 5),
        "2024-02-29 23:30:01": datetime(2024, 2, 29, 23, 30, 1),
    }
    invalid = dict.fromkeys(
        [
            "2024-02-30",
            "2024-03-05 23:30",
            "2024-3-5",
            "2024-03-05\n",
            "0000-01-01",
            "junk",
            "",
        ]
    )
    assert (
        evaluate(session, dates.parse_timestamp, "string", valid | invalid)
        == valid | invalid
    )


def test_parse_midnight_rejects_time_component(session):
    expected = {"2024-03-05": datetime(2024, 3, 5), "2024-03-05 00:00:00": None}
    assert evaluate(session, dates.parse_midnight, "string", expected) == expected


def test_names_are_capitalised_at_spaces_only(spark):
    expected = {
        "OB-GYN": "Ob-gyn",
        " lee  MD ": "Lee  Md",
        "жУ ÉA": "Жу Éa",
        " ": "",
        "": None,
    }
    assert evaluate(spark, text.proper_name, "string", expected) == expected


def test_fields_split_at_commas_outside_quotes(spark):
    def parse_fields(line):
        return F.transform(text.split_fields(line), lambda field: text.unquote(field))

    expected = {
        "a,,b,": ["a", "", "b", ""],
        '1,"Ely, NV",': ["1", "Ely, NV", ""],
        '" ","say ""hi"", Al"': [" ", 'say "hi", Al'],
        '5" nail,x': ['5" nail', "x"],
        '"' + "long, " * 20_000 + '"': ["long, " * 20_000],
    }
    assert evaluate(spark, parse_fields, "string", expected) == expected


def test_rounds_to_cents_before_applying_high_value_threshold(spark):
    def round_and_bucket(amount):
        return claims.value_bucket(money.to_cents(amount))

    expected = {
        49_999.995: "HIGH",
        49_999.99: "NORMAL",
        50_000.0: "HIGH",
        None: "NORMAL",
    }
    assert evaluate(spark, round_and_bucket, "double", expected) == expected


def test_mean_of_exactly_15_days_is_low_risk(spark):
    expected = {15.0: "LOW_RISK", 15.01: "HIGH_RISK", None: "LOW_RISK"}
    assert evaluate(spark, claims.risk_flag, "double", expected) == expected


def test_rounded_ratio_matches_exact_arithmetic(session):
    rng = Random(5)
    cents = [(rng.randint(-(10**8), 10**8), rng.randint(1, 10**8)) for _ in range(300)]
    for _ in range(300):
        scale, odd_factor = rng.randint(1, 10**6), 2 * rng.randint(-150, 150) + 1
        cents += [
            (odd_factor * scale + offset, 200 * scale * rng.choice((1, -1)))
            for offset in (-1, 0, 1)
        ]
    df = frame(
        session, "paid double, billed double", [(p / 100, b / 100) for p, b in cents]
    )
    actual = [
        ratio for (ratio,) in df.select(money.rounded_ratio("paid", "billed")).collect()
    ]

    quotients = [Fraction(paid, billed) for paid, billed in cents]
    hundredths = [
        math.copysign(math.floor(abs(q) * 100 + Fraction(1, 2)), q) for q in quotients
    ]
    assert actual == [value / 100 for value in hundredths]


def test_amount_converts_to_shortest_decimal_representation(session):
    amounts = [
        0.0,
        -0.07,
        1.1,
        1.005,
        49_999.995,
        1e-9,
        9_999_999_999_999.99,
        1e13,
        -3e20,
    ]
    expected = {amount: Decimal(repr(amount)) for amount in amounts} | {None: None}
    assert evaluate(session, money.exact, "double", expected) == expected


def test_totals_are_exact(spark):
    df = frame(spark, "amount double", [(0.1,), (0.2,), (-0.3,), (None,)])
    assert df.agg(money.total("amount")).first()[0] == 0


def test_extreme_amounts_are_summed_separately_to_preserve_precision(spark):
    amounts = [(1, 1e30), (1, 2e30), (2, 1e300), (2, 0.1), (2, 0.2), (2, -1e300)]
    totals_df = (
        frame(spark, "id int, amount double", amounts)
        .groupBy("id")
        .agg(money.total("amount"))
    )
    assert values(totals_df) == [(1, 1e30 + 2e30), (2, 0.3)]


def test_surrogate_keys_do_not_collide_for_similar_values(spark):
    pairs = [
        ("1", "23"),
        ("12", "3"),
        (None, "1"),
        ("1", None),
        ("-", "1"),
        ("", "1"),
        ("1:1", ""),
    ]
    keys_df = frame(spark, "a string, b string", pairs * 2).select(
        keys.surrogate_key("a", "b")
    )
    distinct_keys = {key for (key,) in keys_df.collect()}
    assert len(distinct_keys) == len(pairs)
    assert {len(key) for key in distinct_keys} == {64}
