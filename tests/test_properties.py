"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag
from tickerflow import jobs


@pytest.mark.parametrize("name", ["merge_feeds", "top10_rolling_basket", "train_models", "ticker_day_statuses",
                                  "publisher_weighted_impact", "weekly_top10_baskets"])
def test_same_result_with_other_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        few = getattr(jobs, name)(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = getattr(jobs, name)(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert_same_bag(few, many, digits=9)
