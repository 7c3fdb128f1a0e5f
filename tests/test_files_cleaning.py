"""Upload readers and cleaning operators on small files written by the tests.

All rows below are made up for the tests: names, ids and door names are invented.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from portcullis.operators import cleaning as C
from portcullis.sources import files as FS


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_headers_timestamps_and_codes(spark, scratch):
    path = _write(os.path.join(scratch, "upload.csv"),
                  "Event Time,ユーザーID,Device Name,Result\n"
                  "2025-01-06 09:00:00,P00000001,Main Entrance 1,Granted\n"
                  "2025-01-06 23:30:00, P00000002 ,Side Exit 2,denied.\n"
                  "not a time,bad-id,Main Entrance 1,ERR_READER\n")
    df = FS.read_csv_text(spark, path)
    df = C.standardize_headers(df.drop(FS.CORRUPT, "source_file"))
    assert df.columns == ["timestamp", "person_id", "door_id", "access_result"]
    df = C.normalize_timestamps(df, "timestamp", zone="Asia/Tokyo")
    df = C.standardize_ids(df, {"person_id": r"P[0-9]{8}"})
    df = C.access_code(C.infer_entry_exit(df))
    rows = df.orderBy("person_id").collect()
    assert rows[0].timestamp is None and rows[0].person_id_invalid
    first = [r for r in rows if r.person_id == "P00000001"][0]
    assert first.timestamp == dt.datetime(2025, 1, 6, 0, 0) and first.access_code == 1 and first.is_entry
    second = [r for r in rows if r.person_id == "P00000002"][0]
    assert second.access_code == 0 and second.is_exit
    assert [r.access_result_unknown for r in rows].count(True) == 1


def test_json_lines_document_and_fixed_width(spark, scratch):
    lines = _write(os.path.join(scratch, "a.jsonl"), "\n".join(json.dumps({"id": i, "v": f"x{i}"}) for i in range(3)))
    doc = _write(os.path.join(scratch, "b.json"), json.dumps([{"id": 1, "v": "a"}, {"id": 2, "v": "b"}], indent=2))
    assert FS.read_json_records(spark, lines).count() == 3
    assert sorted(r.v for r in FS.read_json_records(spark, doc).collect()) == ["a", "b"]
    fwf = _write(os.path.join(scratch, "c.txt"), "P00000001DR-000001G\nP00000002DR-000002D\n")
    out = FS.read_fixed_width(spark, fwf, {"person_id": (1, 9), "door_id": (10, 9), "result": (19, 1)}).collect()
    assert out[1].door_id == "DR-000002" and out[1].result == "D"
    kind, df = FS.detect_and_read(spark, doc)
    assert kind == "json" and df.count() == 2


def test_csv_stream_and_conversion(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i in range(2):
        _write(os.path.join(landing, f"part{i}.csv"), f"event_id,door_id\ne{i},D{i}\n")
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("door_id", T.StringType())])
    stream = FS.csv_stream(spark, landing, schema)
    query = (stream.writeStream.format("memory").queryName("csv_landing").trigger(availableNow=True)
             .option("checkpointLocation", os.path.join(scratch, "ck")).start())
    query.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM csv_landing").first().n == 2
    converted = FS.convert_to_parquet(spark, os.path.join(landing, "part0.csv"), os.path.join(scratch, "pq"))
    assert converted.count() == 1


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(None, None, None), ("a", None, 1.5), (None, None, None)],
                               "x string, y string, z double")
    kept = C.drop_empty(df)
    assert kept.columns == ["x", "z"] and kept.count() == 1
    filled = C.fill_missing(spark.createDataFrame([(None, None)], "s string, n double")).first()
    assert filled.s == "missing" and filled.n == 0
    parsed = C.json_to_map(spark.createDataFrame([('{"a": "1", "b": null}',), ("{broken",)], "j string"), "j")
    maps = [r.j for r in parsed.collect()]
    assert maps[0] == {"a": "1"} and maps[1] is None
    jac = spark.range(1).select(C.token_jaccard(F.lit("Main Lobby Door"), F.lit("main door")).alias("j")).first().j
    assert abs(jac - 2 / 3) < 1e-12


def test_device_name_matching(spark):
    doors = spark.createDataFrame([("DR-1", "Main Entrance"), ("DR-2", "Server Room"), ("DR-3", "Main Exit")],
                                  "door_id string, door_name string")
    names = spark.createDataFrame([("main entrance",), ("Servr Room",), ("Loading Bay",)], "device_name string")
    got = {r.device_name: r.door_id for r in C.match_device_names(names, doors).collect()}
    assert got == {"main entrance": "DR-1", "Servr Room": "DR-2"}


def test_device_names_may_differ_in_their_first_letter(spark):
    doors = spark.createDataFrame([("DR-1", "Main Entrance"), ("DR-2", "Server Room"), ("DR-3", " server room ")], "door_id string, door_name string")
    names = spark.createDataFrame([("Nain Entrance",), ("erver room",), (None,), ("",)], "device_name string")
    got = {r.device_name: (r.door_id, round(r.similarity, 3)) for r in C.match_device_names(names, doors).collect()}
    assert got == {"Nain Entrance": ("DR-1", 0.923), "erver room": ("DR-2", 0.909)}


def test_reconcile_and_checksums(spark):
    source = spark.createDataFrame([(i,) for i in range(10)], "event_id long")
    target = spark.createDataFrame([(i,) for i in range(8)], "event_id long")
    done, missing = C.reconcile(source, target, "event_id")
    assert done.count() == 8 and sorted(r.event_id for r in missing.collect()) == [8, 9]
    a = {r.chunk_start: (r.rows, r.checksum) for r in C.chunk_checksums(source, "event_id", 5).collect()}
    b = {r.chunk_start: (r.rows, r.checksum) for r in C.chunk_checksums(target, "event_id", 5).collect()}
    assert a[0] == b[0] and a[5] != b[5]
