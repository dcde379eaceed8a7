"""Plans read several times are computed once, checkpointed, and leave no cache."""

from pyspark.sql import functions as F

from churnwise.operators.lineage import materialize


def test_materialize_keeps_rows_and_releases_cache(spark):
    spark.catalog.clearCache()
    df = spark.range(0, 1000).withColumn("g", F.col("id") % 7)
    out = materialize(df.filter(F.col("g") != 3))
    assert sorted(r[0] for r in out.select("id").collect()) == [i for i in range(1000) if i % 7 != 3]
    # The result reads the checkpoint files, not a cached plan.
    assert not out.is_cached
    assert "InMemoryRelation" not in out._jdf.queryExecution().optimizedPlan().toString()
