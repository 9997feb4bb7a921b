"""Reads of a relational source in even ranges, and exports parsed once, on made-up rows."""
from strata.sources import keyvalue

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_an_export_is_parsed_once(spark, workdir):
    # Made-up export lines; one is cut off and one has no key.
    lines = ['{"Item":{"touch_id":{"S":"t1"}}}', '{"Item":{"touch_id":{"S":"t1"}}}', '{"Item":{"touch_id"', '{"Item":{}}', None]
    exports = spark.createDataFrame([("f", None, x) for x in lines], "export_file string, exported_at timestamp, item string")
    rows, bad = keyvalue.ingest_once(exports, keyvalue.CAMPAIGN_TOUCHES, f"{workdir}/lines")
    plain_rows, plain_bad = keyvalue.ingest(exports, keyvalue.CAMPAIGN_TOUCHES)
    assert rows.schema.simpleString() == plain_rows.schema.simpleString() and rows.count() == 2
    assert sorted(map(repr, bad.collect())) == sorted(map(repr, plain_bad.collect())) and bad.count() == 3
    for stored in (rows, bad):
        assert "from_json" not in stored._jdf.queryExecution().optimizedPlan().toString()
    none, no_bad = keyvalue.ingest_once(exports.limit(0), keyvalue.CAMPAIGN_TOUCHES, f"{workdir}/none")
    assert none.count() == no_bad.count() == 0
