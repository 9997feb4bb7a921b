from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import casts


def test_lenient_number_and_date_casts(spark):
    rows = [
        ("2.5", "1.23455", "2024-01-05"),
        ("-2.5", "-0.01", "2024-02-30"),
        ("1,000", "n/a", "2024-1-5"),
        ("12345678901", "5", "15/04/2024"),
        ("abc", "", " 2024-01-05"),
        (None, None, None),
        ("0", "0", "2024-02-29"),
    ]
    df = spark.createDataFrame(rows, "q string, p string, d string")
    out = df.select(
        casts.try_integer("q").alias("q"), casts.try_decimal("p").alias("p"), casts.try_date("d").alias("d")
    ).collect()
    assert [r.q for r in out] == [Decimal(3), Decimal(-3), None, None, None, None, Decimal(0)]
    assert [r.p for r in out] == [Decimal("1.2346"), Decimal("-0.0100"), None, Decimal("5.0000"), None, None, Decimal(0)]
    assert [str(r.d) if r.d else None for r in out] == ["2024-01-05", None, None, None, None, None, "2024-02-29"]


def test_clean_text_trims_white_space_and_empties(spark):
    df = spark.createDataFrame([(" Active ",), ("\tx\n",), ("   ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(casts.clean_text(F.col("s"))).collect()]
    assert got == ["Active", "x", None, None, None]
