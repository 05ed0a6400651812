"""Landed CSV files whose headers differ, made up for the tests."""

from tickloom.sources.bar_files import BAR_CELLS, read_bar_csvs


def test_cells_go_by_header_name(spark, tmp_path):
    folder = tmp_path / "data" / "raw files"
    folder.mkdir(parents=True)
    (folder / "a_hourly.csv").write_text('OPEN,TIMESTAMP,close\n1,100,"2,5"\n1,100,"2,5"\n,NaN,-\n')
    (folder / "b_hourly.csv").write_text('close,note,Unit,open,close\n" x ""y""\nz",ignored,HOUR,null,9\n')
    (folder / "c+d_hourly.csv").write_bytes("﻿TIMESTAMP, Open\r\n7, 8 \r\n".encode())
    (folder / "e_hourly.csv").write_text("timestamp,open\n")
    (folder / "Merged_hourly.csv").write_text("open\n5\n")
    (folder / "notes.txt").write_text("open\n5\n")
    got = read_bar_csvs(spark, str(tmp_path / "data"), skip="merged")
    assert got.columns == ["path", *BAR_CELLS]
    rows = sorted((r.path.rsplit("/")[-1], r.timestamp or "", r.open, r.close, r.unit, r.volume) for r in got.collect())
    assert rows == [("a_hourly.csv", "100", "1", "2,5", None, None), ("a_hourly.csv", "100", "1", "2,5", None, None), ("a_hourly.csv", "NaN", None, "-", None, None),
                    ("b_hourly.csv", "", "null", ' x "y"\nz', "HOUR", None), ("c+d_hourly.csv", "7", " 8 ", None, None, None)]
    assert read_bar_csvs(spark, str(tmp_path / "data")).count() == 6
    assert read_bar_csvs(spark, str(tmp_path), glob="*.none").count() == 0
