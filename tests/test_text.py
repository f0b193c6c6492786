import pytest
from pyspark.sql import functions as F

from pagegrid.functions.text import csv_field, lenient_int, null_tokens, strict_int, strip_ws


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_strip_ws(spark):
    assert one(spark, strip_ws, "\t a b \r\n\x1c") == "a b"
    assert one(spark, strip_ws, "   ") == ""
    assert one(spark, strip_ws, "x") == "x"


def test_null_tokens(spark):
    for v in ["", "NA", "N/A", "nan", "NULL"]:
        assert one(spark, null_tokens, v) is None
    for v in ["--", "Na", ".---", "0"]:
        assert one(spark, null_tokens, v) == v


@pytest.mark.parametrize("text,value", [(" 7 ", 7), ("+7", 7), ("-3", -3), ("12.0", None), ("12.7", None),
                                        ("1e2", None), ("1_000", None), ("--", None), ("", None),
                                        ("99999999999", None)])
def test_lenient_int(spark, text, value):
    assert one(spark, lenient_int, text) == value


def test_strict_int_fails_on_bad_or_missing(spark):
    assert one(spark, lambda c: strict_int(c, "HR"), " 12 ") == 12
    for bad in ["--", "12.0", None]:
        with pytest.raises(Exception):
            one(spark, lambda c: strict_int(c, "HR"), bad)


def test_csv_field(spark):
    assert one(spark, csv_field, 'Ullorth, Jr.') == '"Ullorth, Jr."'
    assert one(spark, csv_field, 'say "hi"') == '"say ""hi"""'
    assert one(spark, csv_field, "plain") == "plain"
    assert one(spark, csv_field, None) == ""
