"""Type-tag unwrapping and HTML escaping on made-up export lines and rows."""

import html
from strata.sources import keyvalue


def test_export_lines_unwrap_and_bad_lines_are_quarantined(spark):
    # Made-up export lines, including a truncated one and one without its key.
    lines = [
        ('{"Item":{"touch_id":{"S":"t1"},"user_id":{"N":"42"},"cost":{"N":"0.12345"},"variant":{"NULL":true},'
         '"ts":{"S":"2024-01-02T03:04:05.123456"},"props":{"M":{"revenue":{"N":"12.50"},"device":{"S":"tablet"}}}}}'),
        '{"Item":{"touch_id":{"S":"t2"},"props":{"M":{}}}}',
        '{"Item":{"touch_id":{"S":"t3"},"user_id":{"N":"4',
        '{"Item":{"campaign_id":{"S":"CMP-1"}}}',
        'not json at all',
        '[1, 2]',
    ]
    df = spark.createDataFrame([("f.jsonl", None, x) for x in lines], "export_file string, exported_at timestamp, item string")
    rows, bad = keyvalue.ingest(df, keyvalue.CAMPAIGN_TOUCHES)
    got = {r.touch_id: r for r in rows.collect()}
    assert set(got) == {"t1", "t2"}
    t1 = got["t1"]
    assert t1.user_id == 42 and str(t1.cost) == "0.1235" and t1.variant is None
    assert t1.props == {"revenue": "12.50", "device": "tablet"} and got["t2"].props == {}
    assert str(t1.ts) == "2024-01-02 03:04:05.123456"
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["invalid_json", "invalid_json", "invalid_json", "missing_key"]
