import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arpent.functions import geography, numbers, parsing
from arpent.rules import parse_departments
from arpent.sources.tables import create_small_table
from tests.support import session_settings


def assert_maps(spark, function, expected, data_type="string"):
    df = create_small_table(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


@pytest.fixture(params=["true", "false"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_decimal_comma(any_mode):
    valid = {
        "285000,00": 285000,
        "45,5": 45.5,
        "\t7.25 ": 7.25,
        "-1,5E+2": -150,
        ",5": 0.5,
    }
    invalid = [
        "1.234,5",
        "1 000",
        "12d",
        "9F",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "",
        None,
    ]
    assert_maps(any_mode, parsing.parse_decimal_comma, valid | dict.fromkeys(invalid))


def test_parse_number_rejects_decimal_comma(any_mode):
    expected = {
        " 21450.5 ": 21450.5,
        "2e4": 20000,
        "21450,5": None,
        "secret": None,
        "inf": None,
    }
    assert_maps(any_mode, parsing.parse_number, expected)


def test_parse_day(any_mode):
    valid = {"29/02/2024": dt.date(2024, 2, 29), "01/01/1900": dt.date(1900, 1, 1)}
    invalid = [
        "29/02/2023",
        "31/12/1899",
        "1/2/2024",
        "2024-02-03",
        "01/02/2024\n",
        None,
    ]
    assert_maps(any_mode, parsing.parse_day, valid | dict.fromkeys(invalid))


def test_parse_rooms(any_mode):
    expected = {"0": 0, "007": 7, "1000": None, " 2": None, "2.0": None, "-1": None}
    assert_maps(any_mode, parsing.parse_rooms, expected)


def test_department_code_is_trimmed_but_not_padded(spark):
    expected = {
        "\t6\xa0": "6",
        "\u300006 ": "06",
        "2a": "2a",
        " ": None,
        "": None,
        None: None,
    }
    assert_maps(spark, geography.department_code, expected)


def test_zero_pad_does_not_truncate(spark):
    expected = {"1053": "01053", "200054781": "200054781", "": "00000", None: None}
    assert_maps(spark, lambda col: parsing.zero_pad(col, 5), expected)


def test_commune_code(spark):
    expected = {
        ("91", "5"): "91005",
        ("1", "053"): "01053",
        ("971", "101"): "97101",
        ("971", "1"): "97001",
        ("2A", "4"): "2A004",
        ("91", " 228.0"): "91228",
        ("91", "1234"): "911234",
        ("91", None): None,
        (None, "5"): None,
    }
    df = create_small_table(spark, list(expected), "department string, number string")
    actual_df = df.select(
        "*", geography.commune_code(F.col("department"), F.col("number"))
    )
    assert {
        (department, number): code for department, number, code in actual_df.collect()
    } == expected


def test_parent_code_maps_districts_to_cities(spark):
    district_to_city = {"75108": "75056", "69383": "69123", "13201": "13055"}
    unchanged = {code: code for code in ["91228", "69390", "13055", None]}
    assert_maps(spark, geography.parent_code, district_to_city | unchanged)


def test_clamp_preserves_null(spark):
    expected = {-math.inf: 1, 1.5: 1.5, 9.0: 2, None: None}
    assert_maps(spark, lambda col: numbers.clamp(col, 1.0, 2.0), expected, "double")


def test_parse_departments():
    assert parse_departments(" 91,,75, 91 ,1") == ["1", "75", "91"]
    assert parse_departments(["2A "]) == ["2A"]
    assert parse_departments(None) is None
