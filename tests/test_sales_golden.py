"""Two runs of the sales ELT over small hand-written drops (made up for the test)."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

from strata.plans import sales
from strata.streaming import jobs

HEADER = "order_no,line_no,order_date,customer,email,item,qty,unit_price,tax,status\n"
FILE_A = HEADER + """SO1,1,2024-01-05,Ann,ann@example.com,Bike,1,100.00,8.00,NEW
SO1,2,2024-01-05,Ann,ann@example.com,Bike,2,100.00,16.00,NEW
SO2,1,2024-01-06,"Lee, Bo",bo@example.com,Helmet,0,0,,NEW
,1,bad,Cy,cy@example.com,Lock,-1,-1,0,NEW
SO3,1,2024-02-30,Cy,cy@example.com,Lock,-1,5,0,NEW
SO4,1,2024-01-07,Di,di@example.com,Pump,abc,-5,0,NEW
SO5,1,2024-01-07,Di,di@example.com,Pump,1,-0.01,0,NEW
SO6,1,2024-01-08,Ed,,Tyre,1,20,1.6,NEW
SO6,2,2024-01-08,Ed,,Tyre,3,20,4.8,NEW
SO7,x,2024-01-09,Flo,flo@example.com,Bell,2.5,1.23455,-1,NEW
"""
FILE_B = HEADER + """SO1,1,2024-01-05,Ann,ann@example.com,Bike,5,90.00,36.00,SHIPPED
SO2,1,2024-01-06,"Lee, Bo",bo@example.com,Helmet,-4,10,0,RETURNED
"""
FILE_C = HEADER + """SO8,1,2024-01-10,Gus,gus@example.com,Seat,1,30,2.4,NEW
SO6,2,2024-01-08,Ed,,Tyre,3,20,4.8,NEW
SO1,9,2024-01-05,Ann B,ann@example.com,Bike,7,80,44.8,STALE
"""


def _land(store, name, text, when):
    path = os.path.join(store, "erp-data/supply_sales/raw-data", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    ns = int(when.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000_000
    os.utime(path, ns=(ns, ns))


def _paths(workdir):
    return sales.SalesPaths(
        store=f"{workdir}/store", processed=f"{workdir}/processed", errors=f"{workdir}/errors",
        state=f"{workdir}/state", changes=f"{workdir}/changes",
    )


def test_two_runs_match_the_golden_outcome(spark, workdir):
    paths = _paths(workdir)
    _land(paths.store, "supply_sales_a.csv", FILE_A, dt.datetime(2024, 3, 1))
    _land(paths.store, "supply_sales_b.csv", FILE_B, dt.datetime(2024, 3, 2))
    _land(paths.store, "notes.txt", "not a feed\n", dt.datetime(2024, 3, 2))
    run1 = sales.run_sales_elt(spark, paths, "r1", "2024-03-03 00:00:00")
    assert run1.bronze.count() == 12
    assert run1.rejects.count() == 5
    assert run1.dedup.count() == 4
    assert run1.processed.count() == 4
    moved = {r.source_key: r.outcome for r in run1.moves.collect()}
    assert moved["erp-data/supply_sales/raw-data/notes.txt"] == "moved"
    assert not os.path.exists(os.path.join(paths.store, "erp-data/supply_sales/raw-data/supply_sales_a.csv"))
    assert os.path.exists(os.path.join(paths.store, "erp-data/supply_sales/archive/20240303_000000/supply_sales_a.csv"))

    reasons = sorted(r.error_reason for r in run1.rejects.collect())
    assert reasons == sorted(["Missing Sales Order Number", "Invalid Order Date", "Invalid Quantity", "Invalid Unit Price",
                              "Invalid Quantity"])
    bell = [r for r in run1.processed.collect() if r.sales_order_number == "SO7"][0]
    assert bell.sales_order_linenumber is None and bell.quantity == Decimal(3)
    assert bell.unitprice == Decimal("1.2346") and bell.tax == Decimal("-1.0000")

    _land(paths.store, "supply_sales_c.csv", FILE_C, dt.datetime(2024, 2, 1))
    run2 = sales.run_sales_elt(spark, paths, "r2", "2024-03-04 00:00:00")
    rows = run2.processed.collect()
    assert len(rows) == 6
    so1 = [r for r in rows if r.sales_order_number == "SO1"][0]
    assert so1.quantity == Decimal(7) and so1.file_name == "supply_sales_c.csv"
    assert so1.file_row_number == 1 and so1.stg_modified_ts == dt.datetime(2024, 3, 2)
    assert so1.modified_ts == dt.datetime(2024, 3, 4) and so1.created_ts == dt.datetime(2024, 3, 3)
    assert len([r for r in rows if r.sales_order_number == "SO6"]) == 2
    changes = {(r.sales_order_number, r.action) for r in spark.read.parquet(paths.changes).where("batch_id = 'r2'").collect()}
    assert changes == {("SO1", "update"), ("SO6", "insert"), ("SO8", "insert")}


def test_restart_before_archive_changes_nothing(spark, workdir):
    paths = _paths(workdir)
    _land(paths.store, "supply_sales_a.csv", FILE_A, dt.datetime(2024, 3, 1))
    _land(paths.store, "supply_sales_c.csv", FILE_C, dt.datetime(2024, 3, 2))
    first = sales.run_sales_elt(spark, paths, "r1", "2024-03-03 00:00:00", archive_files=False)
    before = sorted(map(tuple, first.processed.collect()))
    again = sales.run_sales_elt(spark, paths, "r1", "2024-03-03 00:00:00")
    assert sorted(map(tuple, again.processed.collect())) == before
    assert sales.read_errors(spark, paths.errors).count() == 4
    assert {r.outcome for r in again.moves.collect()} == {"moved"}


def test_row_numbers_do_not_depend_on_split_size(spark, workdir):
    big = HEADER + "".join(f"SO{i},1,2024-01-05,N{i},n{i}@x,Item{i % 7},{i % 5},1.5,0,NEW\n" for i in range(20000))
    results = []
    for split in ("64k", "128m"):
        paths = _paths(f"{workdir}/{split}")
        _land(paths.store, "supply_sales_big.csv", big, dt.datetime(2024, 3, 1))
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            run = sales.run_sales_elt(spark, paths, "r1", "2024-03-03 00:00:00", archive_files=False)
            results.append(sorted((r.sales_order_number, r.file_row_number) for r in run.bronze.collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]
    assert results[0][0][1] >= 1 and {n for _, n in results[0]} == set(range(1, 20001))


def test_file_that_lands_during_a_run_waits_for_the_next(spark, workdir):
    paths = replace(_paths(workdir), ledger=f"{workdir}/ledger")
    _land(paths.store, "supply_sales_a.csv", FILE_A, dt.datetime(2024, 3, 1))
    _land(paths.store, "notes.txt", "not a feed\n", dt.datetime(2024, 3, 1))
    sales.list_landing(spark, paths, f"{paths.state}/run=r1", sales.landing.SALES_FIELDS)
    _land(paths.store, "supply_sales_b.csv", FILE_B, dt.datetime(2024, 3, 2))
    _land(paths.store, "late.txt", "", dt.datetime(2024, 3, 2))
    first = sales.run_sales_elt(spark, paths, "r1", "2024-03-03 00:00:00")
    assert first.bronze.count() == 10 and first.moves.count() == 2
    assert sorted(os.listdir(paths.landing)) == ["late.txt", "supply_sales_b.csv"]
    sales.run_sales_elt(spark, paths, "r2", "2024-04-03 00:00:00")
    assert os.listdir(paths.landing) == []
    ledger = {r.object_key.rsplit("/", 1)[1]: r for r in spark.read.parquet(paths.ledger).collect()}
    assert {k: (r.batch_id, r.outcome, r.bronze_rows, r.rejected) for k, r in ledger.items()} == {
        "supply_sales_a.csv": ("r1", "loaded", 10, 4), "notes.txt": ("r1", "skipped", 0, 0),
        "supply_sales_b.csv": ("r2", "loaded", 2, 1), "late.txt": ("r2", "skipped", 0, 0),
    }
    assert ledger["late.txt"].archive_key == "erp-data/supply_sales/archive/20240403_000000/late.txt"


HIDDEN = ["_x/supply_sales_b.csv", ".supply_sales_c.csv"]


def test_matching_files_under_hidden_names_are_loaded(spark, workdir):
    paths = _paths(workdir)
    for name, text in zip(["supply_sales_a.csv", *HIDDEN], (FILE_A, FILE_B, FILE_C)):
        _land(paths.store, name, text, dt.datetime(2024, 3, 1))
    run = sales.run_sales_elt(spark, paths, "r1", "2024-03-03 00:00:00")
    rows = run.bronze.groupBy("file_name", "stg_modified_ts").count().collect()
    assert {(r.file_name, r["count"]) for r in rows} == {("supply_sales_a.csv", 10), (HIDDEN[0], 2), (HIDDEN[1], 3)}
    assert {r.stg_modified_ts for r in rows} == {dt.datetime(2024, 3, 1)}
    assert {r.file_name for r in run.bronze.where("file_row_number = 1").collect()} == {"supply_sales_a.csv", *HIDDEN}
    assert run.moves.count() == 3


def test_stream_archives_what_it_has_read(spark, workdir):
    paths = _paths(workdir)
    _land(paths.store, "supply_sales_a.csv", FILE_A, dt.datetime(2024, 3, 1))
    _land(paths.store, HIDDEN[0], FILE_B, dt.datetime(2024, 3, 2))
    _land(paths.store, "notes.txt", "not a feed\n", dt.datetime(2024, 3, 2))
    rows = jobs.stream_sales_elt(spark, paths, f"{workdir}/checkpoint").collect()
    assert [r.quantity for r in rows if r.sales_order_number == "SO1"] == [Decimal(5)]
    assert [files for _, _, files in os.walk(paths.landing) if files] == []
    _land(paths.store, "supply_sales_c.csv", FILE_C, dt.datetime(2024, 3, 5))
    rows = jobs.stream_sales_elt(spark, paths, f"{workdir}/checkpoint").collect()
    assert [r.quantity for r in rows if r.sales_order_number == "SO1"] == [Decimal(7)]
    assert [files for _, _, files in os.walk(paths.landing) if files] == []


def test_several_files_in_a_batch_merge_like_one_after_the_other(spark, workdir):
    results = []
    for size in (1, 4):
        paths = _paths(f"{workdir}/{size}")
        for day, (name, text) in enumerate([("z", FILE_A), ("b", FILE_C), ("c", FILE_B), ("a", FILE_A)], start=1):
            _land(paths.store, f"supply_sales_{name}.csv", text, dt.datetime(2024, 3, day))
        rows = jobs.stream_sales_elt(spark, paths, f"{workdir}/{size}/checkpoint", size).drop("created_ts", "modified_ts")
        results.append(sorted(map(tuple, rows.collect()), key=repr))
        assert len(os.listdir(f"{workdir}/{size}/checkpoint/commits")) // 2 == 4 // size
    assert results[0] == results[1]
    so1 = next(r for r in results[1] if r[0] == "SO1")
    assert (so1[6], so1[10], so1[12], so1[13]) == (2, 2, "supply_sales_a.csv", dt.datetime(2024, 3, 1))
    assert sum(r[0] == "SO6" for r in results[1]) == 3
