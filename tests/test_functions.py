import datetime as dt

from pyspark.sql import functions as F

from safetrace.functions.hierarchy import compact_levels, remainder_levels
from safetrace.functions.names import canonical_company, canonical_model, clean_vin, component_group, main_standard
from safetrace.functions.parse import parse_date_lenient, parse_flag, parse_number, parse_year, parse_ymd
from safetrace.functions.text import clean_narrative, norm_key, squish, tags_to_space


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_years(spark):
    got = one_col(spark, ["9999", "1949", "1999.0", "2036", "abc", " 2001 ", "-1", None], lambda c: parse_year(c, 1950))
    assert got == [None, None, 1999, None, None, 2001, None, None]
    assert one_col(spark, ["1949"], lambda c: parse_year(c, 1949)) == [1949]


def test_dates(spark):
    got = one_col(spark, ["20240229", "20240230", "00000000", " 19990101 ", "1999-01-01", "990101"], parse_ymd)
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(1999, 1, 1), None, None]


def test_lenient_dates(spark):
    got = one_col(spark, ["ODATE 20100304", "03/04/2010", "2010-03-04", "", None, "13/45/2010"], parse_date_lenient)
    assert got == [dt.date(2010, 3, 4), dt.date(2010, 3, 4), dt.date(2010, 3, 4), None, None, None]


def test_flags(spark):
    assert one_col(spark, ["yes", "F", "maybe", None, " 1 ", "no"], parse_flag) == [1, 0, None, None, 1, 0]


def test_numbers(spark):
    got = one_col(spark, ["NaN", "5d", "N/A", " 12 ", "-1", "1,200", "3.5", "UNK"], parse_number)
    assert got == [None, None, None, 12.0, -1.0, None, 3.5, None]


def test_narrative_styles(spark):
    assert one_col(spark, ["a<b>c</b><br>d"], lambda c: squish(tags_to_space(c))) == ["a c d"]
    # made-up narrative with a no-break space, a tab and a full-width letter
    assert one_col(spark, ["a<b>c</b><br>d", "x \tyＡ"], clean_narrative) == ["ac d", "x yA"]


def test_keys(spark):
    got = one_col(spark, ["  air bags :  sensor / module ", "   ", None], norm_key)
    assert got == ["AIR BAGS:SENSOR/MODULE", None, None]


def test_companies(spark):
    got = one_col(spark, ["Acme Motor Co., Ltd.", "Acme S.A.", "Acme S.A. de C.V.", "Cobra Inc", "CORPORATION"],
                  canonical_company)
    assert got == ["ACME MOTOR", "ACME", "ACME", "COBRA", None]


def test_models(spark):
    got = one_col(spark, ["F150", "f-150 (crew)", "  ram  1500 ", "()"], canonical_model)
    assert got == ["F150", "F 150", "RAM 1500", None]


def test_identifiers(spark):
    assert one_col(spark, ["1hg-cm82633a", "???"], clean_vin) == ["1HGCM82633A", None]
    got = one_col(spark, ["571.135", "FMVSS 135", "135, 126", "1234", "FMVSS 571.108", "NO FMVSS"], main_standard)
    assert got == ["135", "135", "135", None, "108", None]


def test_component_groups(spark):
    got = one_col(spark, ["TIRE:TREAD", "BRAKES:DISC", "SEATSX", "WHEELS:HUB", None], component_group)
    assert got == ["TIRES", "SERVICE BRAKES", "SEATS", "WHEELS", None]


def test_levels(spark):
    df = spark.createDataFrame([("A:NONE::B:C",)], "v string")
    assert df.select(compact_levels("v", 3)).first()[0] == ["A", "B", "C"]
    assert df.select(remainder_levels("v", 3)).first()[0] == ["A", "NONE", ":B:C"]


def test_strip_ws_matches_white_space_class_on_every_code_point(spark):
    from safetrace.functions.text import WS_RUN, strip_ws
    cps = [c for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    rows = [(chr(c) * 2 + "a" + chr(c) + "b" + chr(c) * 2,) for c in cps] + [("",), (None,), ("　 \t",)]
    df = spark.createDataFrame(rows, "s string")
    by_regex = F.regexp_replace("s", f"^{WS_RUN}|{WS_RUN}$", "")
    assert df.filter(~F.equal_null(strip_ws("s"), by_regex)).count() == 0


def test_squish_matches_white_space_class_on_every_code_point(spark):
    from safetrace.functions.text import WS_RUN, squish
    cps = [c for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    rows = [(chr(c) * 2 + "a" + chr(c) + " b" + chr(c) * 3 + "c  " + chr(c),) for c in cps] + [("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    by_regex = F.regexp_replace(F.regexp_replace("s", WS_RUN, " "), "^ | $", "")
    assert df.filter(~F.equal_null(squish("s"), by_regex)).count() == 0
