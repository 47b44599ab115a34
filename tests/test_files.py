"""File scans and writers on small files made in the test."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
import zipfile

import pytest
from lmpflow.sources.objects import keys_frame, scan_binary
from lmpflow.sources.reports import scan_by_suffix, scan_csv, scan_many_files, scan_zip_csv

T = dt.datetime


def put(root, key, data: bytes):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def zipped(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_zip_members_bound_by_name(spark, scratch):
    first = "DeliveryDate,DeliveryHour,DeliveryInterval,SettlementPointName,SettlementPointPrice,DSTFlag\n" \
            "11/06/2022,2,1,HB_NORTH,10.5,N\n11/06/2022,2,2,HB_NORTH,,N\n"
    second = "DSTFlag,SettlementPointPrice,SettlementPointName,DeliveryInterval,DeliveryHour,DeliveryDate\n" \
             "Y,NaN,HB_WEST ,1,2,11/06/2022\n"
    put(scratch, "00012301/a.zip", zipped({"one.csv": first, "two.csv": second}))
    # Made-up bytes standing for a damaged archive.
    put(scratch, "00012301/broken.zip", b"PK\x03\x04 this is not really an archive")
    rows, rejects = scan_zip_csv(keys_frame(spark, ["00012301/a.zip", "00012301/broken.zip", "00012301/none.zip"]), scratch, "rtm")
    got = sorted((r.file_key, r.line_no, r.SettlementPointName, r.SettlementPointPrice, r.DSTFlag) for r in rows.collect())
    assert got == [
        ("00012301/a.zip", 1, "HB_NORTH", 10.5, "N"),
        ("00012301/a.zip", 2, "HB_NORTH", None, "N"),
        ("00012301/a.zip", 3, "HB_WEST ", None, "Y"),
    ]
    assert [r.file_key for r in rejects.collect()] == ["00012301/broken.zip"]


def test_csv_missing_column_fails(spark, scratch):
    put(scratch, "k/bad.csv", b"DeliveryDate,HourEnding,SettlementPoint,DSTFlag\n11/06/2022,01:00,N1,N\n")
    with pytest.raises(Exception, match="SettlementPointPrice"):
        scan_csv(keys_frame(spark, ["k/bad.csv"]), scratch, "dam").collect()


def test_csv_header_only_and_reordered(spark, scratch):
    put(scratch, "k/empty.csv", b"DeliveryDate,HourEnding,SettlementPoint,SettlementPointPrice,DSTFlag\n")
    put(scratch, "k/b.csv", b"DSTFlag,SettlementPointPrice,SettlementPoint,HourEnding,DeliveryDate\nN,-3.25,N1,24:00,11/06/2022\n")
    rows = scan_csv(keys_frame(spark, ["k/empty.csv", "k/b.csv"]), scratch, "dam").collect()
    assert [(r.file_key, r.line_no, r.DeliveryDate, r.HourEnding, r.SettlementPoint, r.SettlementPointPrice) for r in rows] == [
        ("k/b.csv", 1, "11/06/2022", "24:00", "N1", -3.25)
    ]


def test_suffix_routing(spark, scratch):
    text = "DeliveryDate,HourEnding,SettlementPoint,SettlementPointPrice,DSTFlag\n11/06/2022,01:00,N1,1.0,N\n"
    put(scratch, "d/a.csv", text.encode())
    put(scratch, "d/b.zip", zipped({"r.csv": text}))
    put(scratch, "d/c.ZIP", zipped({"r.csv": text}))
    put(scratch, "d/d.txt", text.encode())
    # Made-up junk under a report name.
    put(scratch, "d/e.csv", b"\x00\x01\x02 junk")
    keys = keys_frame(spark, ["d/a.csv", "d/b.zip", "d/c.ZIP", "d/d.txt", "d/e.csv"])
    rows, rejects = scan_by_suffix(keys, scratch, "dam")
    assert sorted(r.file_key for r in rows.collect()) == ["d/a.csv", "d/b.zip"]
    assert [r.file_key for r in rejects.collect()] == ["d/e.csv"]


def test_many_files_empty_list(spark, scratch):
    rows, _ = scan_many_files(keys_frame(spark, []), scratch, "as")
    assert rows.count() == 0
    assert rows.columns[:2] == ["file_key", "line_no"]


def test_binary_includes_hidden_and_empty(spark, scratch):
    put(scratch, "p/_SUCCESS", b"")
    put(scratch, "p/x/.keep", b"k")
    put(scratch, "p/x/r.csv", b"abc")
    got = sorted((r.file_key, r.length, bytes(r.content)) for r in scan_binary(
        keys_frame(spark, ["p/_SUCCESS", "p/x/.keep", "p/x/r.csv", "p/missing"]), scratch).collect())
    assert got == [("p/_SUCCESS", 0, b""), ("p/x/.keep", 1, b"k"), ("p/x/r.csv", 3, b"abc")]


def published_frame(spark):
    cols = "output_key string, line_no int, date timestamp_ntz, price double, repeated_hour_flag int"
    k1 = "actuals/dam/ercot/N1/2022/N1_dam_202211.csv.gz"
    k2 = "actuals/rtm/ercot/N1/2022/N1_rtm_202211.csv.gz"
    k3 = "actuals/spin/ercot/ANCSVCS_HB_PAN/2022/ANCSVCS_HB_PAN_spin_202211.csv.gz"
    return spark.createDataFrame(
        [
            (k1, 2, T(2022, 11, 6, 1), 0.0001, 1),
            (k1, 1, T(2022, 11, 6, 1), 20.25, 0),
            (k2, 1, T(2022, 11, 6, 0), -1.5, 0),
            (k3, 1, T(2022, 11, 6, 0), None, 0),
        ],
        cols,
    ), (k1, k2, k3)


def test_list_objects_keeps_every_object(spark, scratch):
    from lmpflow.sources.listing import list_objects

    for key, data in (("top.txt", b"t"), ("a/_SUCCESS", b""), ("a/2022/09/r.csv", b"abc"), ("a/2022/09/.keep", b""),
                      ("b/x/y/z/deep.zip", b"zz")):
        put(scratch, key, data)
    got = sorted((r.file_key, r.size_bytes) for r in list_objects(spark, scratch).collect())
    assert got == [("a/2022/09/.keep", 0), ("a/2022/09/r.csv", 3), ("a/_SUCCESS", 0), ("b/x/y/z/deep.zip", 2), ("top.txt", 1)]
    assert all(r.modified_at is not None for r in list_objects(spark, scratch).collect())


def test_listing_stream_sees_new_objects(spark, scratch):
    from lmpflow.sources.listing import listing_stream

    root = os.path.join(scratch, "bucket")
    put(root, "00012331/2022/09/dam_20220921_r00.csv", b"abc")
    out = os.path.join(scratch, "out")
    q = listing_stream(spark, root).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = [(r.file_key, r.size_bytes) for r in spark.read.parquet(out).collect()]
    assert got == [("00012331/2022/09/dam_20220921_r00.csv", 3)]
