"""Sizes of the tasks that work on the shop's tables."""

from wrenchbay.session import keep_tasks_small

FIRST = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_tables_are_dealt_to_more_partitions_than_the_session_has(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "6")
    keep_tasks_small(own)
    assert own.range(10).repartition("id").rdd.getNumPartitions() <= 30
    assert own.conf.get(FIRST) == "30"


def test_a_number_that_the_session_chose_is_kept(spark):
    own = spark.newSession()
    own.conf.set(FIRST, "7")
    keep_tasks_small(own)
    assert own.conf.get(FIRST) == "7"
