"""Tests for column expressions on edge cases where Spark's built-ins would give the wrong result.

The malformed values are synthetic.
"""

import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cellcast.functions import (
    exact_sums,
    geohash,
    metrics,
    moments,
    numbers,
    text,
    times,
)
from cellcast.storage import literal_table
from tests.builders import cell_at
from tests.support import close, values


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(inputs, *expressions, sql_type="string"):
        df = literal_table(spark, [(value,) for value in inputs], f"x {sql_type}")
        return dict(zip(inputs, values(df, *expressions), strict=True))

    return evaluate_expressions


def exact_bounding_box(cell):
    """Compute a geohash's centre and half-extents from the definition, using exact arithmetic."""
    bits = "".join(f"{geohash.ALPHABET.index(char):05b}" for char in cell.lower())
    centres, half_extents = [], []
    for axis_bits, extent in ((bits[1::2], 90), (bits[::2], 180)):
        half_extent = Fraction(extent, 2 ** len(axis_bits))
        centres.append(float((2 * int(axis_bits, 2) + 1) * half_extent - extent))
        half_extents.append(float(half_extent))
    return (*centres, *half_extents)


def test_decodes_known_geohashes(evaluate):
    cases = {
        "ezs42": (42.60498046875, -5.60302734375, 0.02197265625, 0.02197265625),
        "EZS42": (42.60498046875, -5.60302734375, 0.02197265625, 0.02197265625),
        "0": (-67.5, -157.5, 22.5, 22.5),
        "s": (22.5, 22.5, 22.5, 22.5),
        "z": (67.5, 157.5, 22.5, 22.5),
        **dict.fromkeys(
            [None, "", "ezsa2", " ezs42", "ezs42\n", "e" * 40 + "!"], (None,) * 4
        ),
    }
    assert evaluate(cases, *geohash.decode("x").values()) == cases


def test_decodes_geohashes_of_any_length(evaluate):
    rng = random.Random(0)
    cells = {"".join(rng.choices(geohash.ALPHABET, k=1 + i % 40)) for i in range(800)}
    # Near the origin, even the last character of a very long geohash affects the decoded value.
    cells |= {"z" * 12, "z" * 24, "0" * 30, "s" + "0" * 50 + "z"}
    for cell, bbox in evaluate(cells, *geohash.decode("x").values()).items():
        assert bbox == pytest.approx(exact_bounding_box(cell), rel=1e-14, abs=0)


def test_extracts_grid_cells_prefixes_and_positions(evaluate):
    cases = {"TDR000xy": "tdr000", "tdr000": "tdr000", "tdr00": None, "tdr000a": None}
    assert evaluate(cases, geohash.grid_cell("x")) == cases
    prefixes = {"tdr0": ["tdr", "tdr0"], "td": [], None: []}
    assert evaluate(prefixes, geohash.geohash_prefixes("x", shortest=3)) == prefixes
    positions = {cell_at(x, y): (x, y) for x, y in [(0, 0), (32767, 1), (12345, 32767)]}
    assert evaluate(positions, *geohash.grid_position("x").values()) == positions


def test_parses_time_fields(evaluate):
    invalid = [
        None,
        "",
        "24:00",
        "12:60",
        "1:2:60",
        "noon",
        "7:30 ",
        "7:30\n",
        "007:30",
        "٧:٣٠",
    ]
    cases = {
        "0:0": (0, 0, 0, 0),
        "7:5": (7, 5, 0, 425),
        "07:30": (7, 30, 0, 450),
        "23:59:58": (23, 59, 58, 1439),
        **dict.fromkeys(invalid, (None, None, 0, None)),
    }
    extractors = (times.hour, times.minute, times.second, times.minute_of_day)
    assert evaluate(cases, *(extract("x") for extract in extractors)) == cases


def test_time_bin_bounds_are_inclusive(evaluate):
    bin_bounds = {
        "night": (0, 5),
        "morning_rush": (6, 9),
        "midday": (10, 12),
        "afternoon_rush": (13, 17),
        "evening": (18, 20),
        "late_night": (21, 23),
        "nan": (None,),
    }
    cases = {hour: name for name, bounds in bin_bounds.items() for hour in bounds}
    assert evaluate(cases, times.time_bin("x"), sql_type="int") == cases


def test_day_of_week_and_slot_handle_extreme_day_numbers(evaluate):
    cases = {
        48: (6, 4613),
        49: (0, 4709),
        -1: (6, -91),
        2**31 - 1: (1, (2**31 - 1) * 96 + 5),
    }
    expressions = times.day_of_week("x"), times.slot("x", lit("1:29"))
    assert evaluate(cases, *expressions, sql_type="int") == cases


def test_parses_binary_flags(evaluate):
    cases = {
        **dict.fromkeys(["Allowed", " YES ", "true", "1", "\tyes\xa0"], 1),
        **dict.fromkeys(["Not Allowed", "no", "maybe", "Y", "1.0", "", None], 0),
    }
    assert evaluate(cases, text.parse_binary_flag("x")) == cases


def test_normalize_category_trims_only_surrounding_whitespace(evaluate):
    cases = {
        f"{text.WHITE_SPACE}Ring Road{text.WHITE_SPACE}": "Ring Road",
        "\t": "",
        "\N{ZERO WIDTH SPACE}à": "\N{ZERO WIDTH SPACE}à",
        None: "nan",
    }
    assert evaluate(cases, text.normalize_category("x")) == cases


def test_parse_number_accepts_only_finite_decimals(evaluate):
    invalid = [
        "70F",
        "1.5d",
        "21,5",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "",
        "\xa01",
        None,
    ]
    cases = {
        "21.5": 21.5,
        "2e1": 20.0,
        ".5": 0.5,
        "5.": 5.0,
        " +7\t": 7.0,
        **dict.fromkeys(invalid),
    }
    assert evaluate(cases, text.parse_number("x")) == cases


def test_clip_returns_null_for_missing_values(evaluate):
    cases = {-1.0: 0.0, 0.4: 0.4, 2.0: 1.0, math.inf: 1.0, None: None, math.nan: None}
    assert evaluate(cases, numbers.clip("x"), sql_type="double") == cases


def test_cyclical_encode_is_exact_at_quarter_periods_without_negative_zero(evaluate):
    encoded = evaluate(
        [0, 6, 12, 18, None], *numbers.cyclical_encode("x", 24), sql_type="int"
    )
    expected = [(0.0, 1.0), (1.0, 0.0), (0.0, -1.0), (-1.0, 0.0), (None, None)]
    assert repr(list(encoded.values())) == repr(expected)
    assert evaluate([3], *numbers.cyclical_encode("x", 0), sql_type="int") == {
        3: (None, None)
    }


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        ([1, 2, 3], [1, 2, 4], (0.5, 50.0)),
        ([1, 2, 3], [3, 2, 1], (-3.0, 0.0)),
        ([0.1] * 30, [0.1] * 30, (1.0, 100.0)),
        ([0.1] * 30, [0.2] * 30, (0.0, 0.0)),
        ([1], [1], (None, None)),
    ],
)
def test_r2_and_score(spark, labels, predictions, expected):
    df = literal_table(
        spark, list(zip(labels, predictions, strict=True)), "y double, p double"
    )
    r2 = metrics.r2("y", "p")
    assert close(df.agg(r2, metrics.score(r2)).first(), expected)


def test_merged_partial_aggregates_match_global_statistics(spark):
    rng = random.Random(0)
    rows = [(i % 7, rng.random() + i % 7) for i in range(200)]
    df = literal_table(spark, [*rows, (8, None)], "part int, x double")
    merged_df = (
        df.groupBy("part")
        .agg(*moments.summary_aggregates("x"))
        .agg(*moments.merge_aggregates())
    )
    sample = [x for _, x in rows]
    expected = (200, statistics.mean(sample), statistics.stdev(sample))
    assert close(
        values(merged_df, "n", moments.mean(), moments.deviation()), [expected]
    )


def test_exact_sums_retract_values_without_rounding_error(spark):
    rng = random.Random(0)
    retracted = [rng.random() for _ in range(100)]
    rows = [(x, 1) for x in [*retracted, *[1 / 3] * 3]] + [(x, -1) for x in retracted]
    df = literal_table(spark, rows, "x double, sign int")
    terms_df = df.select(*exact_sums.signed_sum_terms("x", col("sign")))
    totals_df = terms_df.agg(*(F.sum(name).alias(name) for name in terms_df.columns))
    [(n, mean, stddev)] = values(
        totals_df, "n", exact_sums.mean(), exact_sums.deviation()
    )
    assert (n, stddev) == (3, 0.0)
    assert mean == pytest.approx(1 / 3, rel=1e-15)
