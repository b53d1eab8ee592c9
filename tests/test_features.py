"""IDF and unit-variance scaling."""

from pyspark.sql import functions as F

from mise.operators import features


def test_scaling_example(spark):
    values = spark.createDataFrame(
        [(1, 0, 1.0), (1, 1, 5.0), (2, 0, 2.0), (2, 1, 5.0), (3, 0, 6.0), (3, 1, 5.0)],
        "_c0 long, bucket int, value double",
    )
    got = {(r._c0, r.bucket): r.scaled for r in features.scale_to_unit_variance(values, 3).collect()}
    assert abs(got[(1, 0)] - 0.377964) < 1e-6
    assert abs(got[(2, 0)] - 0.755929) < 1e-6
    assert abs(got[(3, 0)] - 2.267787) < 1e-6
    assert got[(1, 1)] == got[(2, 1)] == got[(3, 1)] == 0.0


def test_dense_idf_covers_unseen_buckets(spark):
    tf = spark.createDataFrame([(1, 0, 2.0), (2, 0, 1.0), (2, 2, 1.0)], "_c0 long, bucket int, tf double")
    idf = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_table(spark, tf, 3, 4).collect()}
    import math

    assert idf[0] == (2, math.log(4 / 3))
    assert idf[1] == (0, math.log(4))
    assert idf[3] == (0, math.log(4))
