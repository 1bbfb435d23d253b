"""Odd characters in CSV lines, and binned AUC where most rows share few scores."""

from __future__ import annotations

import pytest

from colliderml.functions import NUMERIC_COLUMNS
from colliderml.operators import ranking
from colliderml.sources.csv_files import land_lines, line_problems, parse_lines, read_csv
from colliderml.streaming.ingest import ingest_stream

# Made-up lines: other line-end characters, a tab-only line, a carriage return inside a line.
LINES = ["1.5\x85,2.0", "1.0,2 ", "1.0,2.0\r,3.0", "\t", "", "  ", "1.0,2.0\r"]
EXPECTED = [(None, 2.0, None), (1.0, None, None), (1.0, None, 3.0), (None, None, None), (1.0, 2.0, None)]


def first_three(df):
    return sorted((tuple(r) for r in df.select(*NUMERIC_COLUMNS[:3]).collect()), key=repr)


def test_batch_stream_and_line_parsing_agree_on_odd_lines(spark, scratch):
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(LINES)], "file_name string, line_no bigint, line string")
    expected = sorted(EXPECTED, key=repr)
    assert first_three(parse_lines(lines)) == expected
    land_lines(lines, f"{scratch}/inbox")
    assert first_three(read_csv(spark, f"{scratch}/inbox")) == expected
    ingest_stream(spark, f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/checkpoint")
    assert first_three(spark.read.parquet(f"{scratch}/table")) == expected
    report = line_problems(lines).first()
    assert (report["lines"], report["blank_lines"], report["bad_field_lines"]) == (7, 2, 4)


def test_binned_auc_is_close_when_most_rows_share_two_scores(spark):
    rare = [("m", i / 4000, float(i % 2)) for i in range(2000)]
    rows = rare + [("m", 0.6, 0.0)] * 9000 + [("m", 0.61, 1.0)] * 9000
    df = spark.createDataFrame(rows, "g string, score double, label double")
    exact = ranking.exact_auc(df, ["g"]).first()["auc"]
    assert ranking.binned_auc(df, ["g"]).first()["auc"] == pytest.approx(exact, abs=0.005)
