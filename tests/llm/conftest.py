import pytest


@pytest.fixture()
def table(spark):
    """A table of made-up rows that also has columns an operator doesn't know, some named like its own."""
    def make(rows, schema):
        df = spark.createDataFrame(rows, schema)
        extra = {c: spark_null(c) for c in ("score", "n", "rank", "a", "line", "cut", "length", "bits") if c not in df.columns}
        return df.withColumns(extra)

    def spark_null(name):
        from pyspark.sql import functions as F
        return F.lit(name)

    return make
