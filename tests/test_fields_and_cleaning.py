"""Golden cases for CSV field parsing, line checks, cleaning and scaling."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from colliderml.functions import clean_feature, keyed_uniform, parse_number_field
from colliderml.operators import scaling
from colliderml.sources.csv_files import line_problems, parse_lines


def test_number_fields(spark):
    texts = ["1.5", " 2 ", "-3e2", "+.5", "1.", "NaN", "Inf", "-Inf", "", "abc", "nan", "inf", "1.2.3",
             "−1", " NaN", "1d", "Infinity", "9" * 400]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number_field(F.col("t"))).collect()]
    assert got[:5] == [1.5, 2.0, -300.0, 0.5, 1.0]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert got[8:17] == [None] * 9
    assert got[17] == math.inf


def test_dirty_lines(spark):
    # made-up landed lines covering header, short, long, junk and blank cases
    lines = ["label,f1,f2", "1.000000000000000000e+00,8.5e-01,-2.5e-01", "0.0,,1.5", "1.0,abc,2.0", "0.0,3.0",
             "1.0,1.0,2.0,9.0", "0.0,NaN,Inf", "", "   ", ",4.0,-Inf\r"]
    df = spark.createDataFrame([("a.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no long, line string")
    parsed = parse_lines(df).orderBy("line_no").select("line_no", "label", "f1", "f2", "f3").collect()
    assert len(parsed) == 8
    assert [tuple(r)[1:3] for r in parsed][:6] == [(None, None), (1.0, 0.85), (0.0, None), (1.0, None), (0.0, 3.0),
                                                   (1.0, 1.0)]
    assert parsed[-1]["label"] is None and parsed[-1]["f2"] == -math.inf and parsed[-1]["f3"] is None
    p = line_problems(df).first()
    assert (p["lines"], p["blank_lines"], p["long_lines"]) == (10, 2, 0)
    assert p["short_lines"] == 8 and p["bad_field_lines"] == 2 and p["clean_lines"] == 0


def test_cleaning_order(spark):
    values = [float("nan"), math.inf, -math.inf, 1e39, 12.5, -11.0, 0.5, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(clean_feature("x")).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 10.0, -10.0, 0.5, None]


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "f1 double, f2 double")
    moments = scaling.population_moments(df, ["f1", "f2"])
    cols = scaling.standardize_population_columns(moments, ["f1", "f2"])
    got = [tuple(r) for r in df.select(*cols).orderBy("f1").collect()]
    assert [round(a, 6) for a, _ in got] == [-1.224745, 0.0, 1.224745]
    assert [b for _, b in got] == [0.0, 0.0, 0.0]
    vec = scaling.assembler(["f1", "f2"]).transform(df)
    sample = scaling.fit_sample_scaler(vec).transform(vec).select(scaling.scaled_array().alias("s")).collect()
    assert sorted(r["s"][0] for r in sample) == pytest.approx([-1.0, 0.0, 1.0])
    assert {r["s"][1] for r in sample} == {0.0}


def test_keyed_uniform_is_a_function_of_the_key(spark):
    df = spark.range(0, 2000).withColumn("u", keyed_uniform("42", "id"))
    again = spark.range(0, 2000).repartition(7).withColumn("u", keyed_uniform("42", "id"))
    assert df.orderBy("id").collect() == again.orderBy("id").collect()
    share = df.where("u < 0.8").count() / 2000
    assert 0.75 < share < 0.85


def test_cleaning_steps_and_vector_lists(spark):
    from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
    from pyspark.sql.types import StructField, StructType

    from colliderml.functions import clip, narrow_to_float, replace_non_finite, vector_to_list

    df = spark.createDataFrame([(float("nan"),), (None,), (11.0,)], "x double")
    got = [tuple(r) for r in df.select(narrow_to_float("x"), replace_non_finite(narrow_to_float("x")),
                                         clip(replace_non_finite(narrow_to_float("x")))).collect()]
    assert math.isnan(got[0][0]) and got[0][1:] == (0.0, 0.0)
    assert got[1] == (None, None, None)
    assert got[2] == (11.0, 11.0, 10.0)
    vecs = spark.createDataFrame([(Vectors.dense([1.0, 2.0]),), (SparseVector(2, {1: 3.0}),), (None,)],
                                 StructType([StructField("v", VectorUDT())]))
    assert [r[0] for r in vecs.select(vector_to_list("v")).collect()] == [[1.0, 2.0], [0.0, 3.0], None]


def test_read_csv_by_position(spark, scratch):
    from colliderml.sources.csv_files import read_csv
    from pyspark.sql.types import DoubleType, StructField, StructType

    path = f"{scratch}/dirty.csv"
    with open(path, "w") as fh:  # made-up dirty file
        fh.write("label,f1,f2\n1.0,abc,2.0\n0.0,3.0\n1.0,1.0,2.0,9.0\n\n,4.0,-Inf\n")
    schema = StructType([StructField(c, DoubleType()) for c in ("label", "f1", "f2")])
    got = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    assert got == [(None, None, None), (1.0, None, 2.0), (0.0, 3.0, None), (1.0, 1.0, 2.0), (None, 4.0, -math.inf)]


def test_frame_helpers(spark):
    from colliderml.operators import frames

    df = spark.createDataFrame([(1.0, 2.0, 3.0, 0.9)], "label double, f1 double, g double, f2 double")
    assert frames.select_by_prefix(df, "f", before=("label",), after=("g",)).columns == ["label", "f1", "f2", "g"]
    assert frames.cast_label(df, to="int").schema["label"].dataType.simpleString() == "int"
    with frames.cached(df) as kept:
        assert kept.is_cached
    assert not df.is_cached
    assert [r[0] for r in frames.top_rows(spark.range(100).toDF("x"), [F.col("x").desc()], 3).collect()] == [99, 98, 97]


def test_cleaned_arrays_are_single_precision(spark):
    from colliderml.functions import clean_feature_array

    df = spark.createDataFrame([tuple([1.5] * 28)], ", ".join(f"f{i} double" for i in range(1, 29)))
    assert df.select(clean_feature_array().alias("x")).schema["x"].dataType.simpleString() == "array<float>"
