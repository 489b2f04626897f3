"""CSV deliveries read by header, and triggered streams that resume without re-reading."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tessera.sources.csv_types import track_csv_types
from tessera.streaming.totals import current_totals, run_running_totals


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\r\n")
        w.writerow(header)
        w.writerows(rows)


def test_running_totals_count_late_rows(spark, tmp_path):
    src = tmp_path / "facts"
    schema = StructType.fromDDL("store string, amount double")
    spark.createDataFrame([("s1", 1.0), ("s2", 2.0)], schema).write.parquet(str(src / "f1"))

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))

    def aggs():
        return [F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")]

    run_running_totals(stream(), ["store"], aggs(), str(tmp_path / "t"), str(tmp_path / "cp"))
    spark.createDataFrame([("s1", 5.0)], schema).write.parquet(str(src / "f2"))  # a late delivery
    run_running_totals(stream(), ["store"], aggs(), str(tmp_path / "t"), str(tmp_path / "cp"))
    got = sorted(tuple(r) for r in current_totals(spark, str(tmp_path / "t"), ["store"]).collect())
    assert got == [("s1", 6.0, 2), ("s2", 2.0, 1)]


def test_types_widen_by_delivery_in_any_order(spark, tmp_path):
    """Made-up files: each column's text outgrows its type at another delivery."""
    header = ["small", "big", "part", "at", "mixed", "none"]
    files = {"f_20240101.csv": [["1", "+7", "3", "", "5", " "], [" 2 ", "", "", "", "", ""]],
             "f_20240108.csv": [["-3", "3000000000", "2.50", "2024-01-08T10:00:00Z", "2024-01-08T10:00:00+01:00", ""]],
             "f_20240115.csv": [["4", "1", "x", "2024-01-08T10:00:00", "1", ""]]}
    d1, d2, d3 = (dt.date(2024, 1, d) for d in (1, 8, 15))
    expected = {("small", d1, None, "INT"), ("big", d1, None, "INT"), ("big", d2, "INT", "BIGINT"), ("part", d1, None, "INT"), ("part", d2, "INT", "DOUBLE"),
                ("part", d3, "DOUBLE", "STRING"), ("at", d2, None, "TIMESTAMP"), ("at", d3, "TIMESTAMP", "STRING"), ("mixed", d1, None, "INT"),
                ("mixed", d2, "INT", "STRING")}
    for turn, order in enumerate((sorted(files), sorted(files, reverse=True))):
        landing = tmp_path / f"landing{turn}"
        landing.mkdir()
        for name in order:
            write_csv(landing / name, header, files[name])
            changes = track_csv_types(spark, str(landing), str(tmp_path / f"types{turn}"), str(tmp_path / f"checkpoint{turn}"))
        assert {tuple(r) for r in changes.collect()} == expected
