import datetime as dt
from decimal import Decimal

from strata.operators import quality

SCHEMA = (
    "sales_order_number string, order_date date, quantity decimal(10,0), unitprice decimal(38,4), "
    "item string, email string, file_row_number bigint, file_name string, stg_modified_ts timestamp"
)
T1, T2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
D = dt.date(2024, 1, 5)


def rows():
    return [
        ("SO1", D, Decimal(1), Decimal(100), "Bike", "a@x", 1, "a.csv", T1),
        ("SO1", D, Decimal(5), Decimal(90), "Bike", "a@x", 1, "b.csv", T2),
        (None, D, Decimal(1), Decimal(1), "Lock", "c@x", 4, "a.csv", T1),
        ("SO3", None, Decimal(-1), Decimal(5), "Lock", "c@x", 5, "a.csv", T1),
        ("SO4", D, None, Decimal(-5), "Pump", "d@x", 6, "a.csv", T1),
        ("SO5", D, Decimal(1), Decimal("-0.01"), "Pump", "d@x", 7, "a.csv", T1),
        ("SO2", D, Decimal(0), Decimal(0), "Helmet", "b@x", 3, "a.csv", T1),
        ("SO2", D, Decimal(-4), Decimal(10), "Helmet", "b@x", 2, "b.csv", T2),
        ("SO6", D, Decimal(1), Decimal(20), "Tyre", None, 8, "a.csv", T1),
        ("SO6", D, Decimal(3), Decimal(20), "Tyre", None, 9, "a.csv", T1),
    ]


def test_first_failing_rule_and_complement(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    valid, rejects = quality.split_rejects(df)
    reasons = {r.file_row_number: r.error_reason for r in rejects.collect() if r.file_name == "a.csv"}
    assert reasons == {
        4: "Missing Sales Order Number", 5: "Invalid Order Date", 6: "Invalid Quantity", 7: "Invalid Unit Price"
    }
    assert valid.count() + rejects.count() == df.count()
    assert quality.filter_valid(df).count() == valid.count()
