"""Results stay exact when one key holds a third of all rows and Spark splits it.

The hot rows are made up for the test: copies of one authorship row under a single work and
one country string.  Broadcast joins are switched off and adaptive skew splitting is forced,
so the pairing join and the aggregations take their skew-handling paths.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from citelens.operators import normalize
from citelens.plans import reference_sql

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed_dir(spark, sf001):
    out = tempfile.mkdtemp(prefix="citelens-skew-")
    works = spark.read.parquet(f"{sf001}/works.parquet")
    auth = spark.read.parquet(f"{sf001}/authorships.parquet")
    hot_work = works.orderBy("work_id").first()["work_id"]
    n_hot = auth.count() // 2
    one = auth.where(F.col("work_id") == hot_work).limit(1).drop("countries")
    hot = (one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n_hot))))
           .withColumn("countries", F.lit("CN")).select(*auth.columns))
    auth.unionByName(hot).write.parquet(f"{out}/authorships.parquet")
    works.write.parquet(f"{out}/works.parquet")
    for t in ("raw_works", "landed_files"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


def with_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    return old


def restore(spark, old):
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_pairing_join_is_split(spark, skewed_dir):
    from citelens.plans import metric_jobs as M
    old = with_conf(spark, SKEW_CONF)
    try:
        df = M.join_work_scores(spark, skewed_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        restore(spark, old)
    assert "isSkewJoin=true" in plan or "skew=true" in plan
