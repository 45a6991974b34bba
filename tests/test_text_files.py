import random

import pytest
from pyspark.sql import functions as F
from pointclust.sources.tables import SURVEY_POINTS, read_project_table, read_survey_points
from pointclust.sources.text_files import import_text_files, read_text_files, write_text_files
from pointclust.streaming.sheet_files import import_sheet_files, read_imported


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_odd_values_read_back_exactly(spark, scratch):
    rng = random.Random(4)
    pieces = ['"', '""', ",", "\\", '\\"', "\n", "\r", "\r\n", " ", "\t", "é", "漢", "🙂", "a", "NULL", "\\N", "'", ";", "#", "\u0000", " ", "﻿"]
    texts = [None, "", " ", '""', '"', "\n", *("".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(600)), "x" * 200_000]
    numbers = [None, float("nan"), float("inf"), float("-inf"), -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 1 / 3]
    rows = [(i, t, texts[-i], numbers[i % 9], numbers[i % 7], i * 977_777_777) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[9]], "point_id long, site_code string, person_role string, x_val double, y_val double, us long").select(
        "point_id", "site_code", "person_role", "x_val", "y_val", F.timestamp_micros("us").cast("timestamp_ntz").alias("recorded_at"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.col("site_code").alias("remarks"))
    write_text_files(frame.repartition(3), f"{scratch}/text")
    back = import_text_files(spark, f"{scratch}/text", SURVEY_POINTS, f"{scratch}/table")
    assert same_rows(back, frame)


def test_survey_points_read_back_exactly(spark, odd, scratch):
    write_text_files(read_survey_points(spark, odd), f"{scratch}/text")
    assert same_rows(import_text_files(spark, f"{scratch}/text", SURVEY_POINTS, f"{scratch}/table"), read_survey_points(spark, odd))


HEADER = ",".join(SURVEY_POINTS.names)


@pytest.mark.parametrize("line", ["12x,A,Boy,1,2,,,", "1,A,Boy,1;5,2,,,", "1,A,Boy,1,2,yesterday,,", "1,A,Boy,1,2", "1,A,Boy,1,2,,,,more"])
def test_a_bad_value_fails_the_import(spark, scratch, line):
    text = lambda *lines: spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{scratch}/text")
    text(HEADER, "1,A,Boy,1,2,2025-01-01T00:00:00.000001,,")
    assert read_text_files(spark, f"{scratch}/text", SURVEY_POINTS).count() == 1
    text(HEADER, line)
    with pytest.raises(Exception):
        import_text_files(spark, f"{scratch}/text", SURVEY_POINTS, f"{scratch}/table")


def test_rows_of_a_stopped_import_do_not_count(spark, sf001, scratch):
    sheet, sites = read_project_table(spark, sf001, "sheet_rows"), read_project_table(spark, sf001, "sites")
    write_text_files(sheet, f"{scratch}/drop")
    import_sheet_files(spark, f"{scratch}/drop", sites, f"{scratch}/out")
    points = read_imported(spark, f"{scratch}/out", "points")
    n = points.count()
    points.limit(5).write.parquet(f"{scratch}/out/points/batch=stopped")
    assert read_imported(spark, f"{scratch}/out", "points").count() == n
