"""Article signals stored batch by batch against those of a single run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tickerflow.functions import columns as C
from tickerflow.plans import article_signals
from tickerflow.sources.tables import NEWS_RAW, table_path

NEXT_DAY = ["next_day_sentiment", "next_day_return_pct"]  # known only once the next day has landed


@pytest.fixture(scope="module")
def news(spark, sf_small):
    day = F.to_date(C.round_to_quarter_hour(C.parse_publish_time(F.col("publish_date"))))
    return spark.read.schema(NEWS_RAW).parquet(table_path(sf_small, "news_raw")).withColumn("_day", day)


def store(spark, root, batches, folder) -> str:
    for batch_id, batch in batches:
        article_signals.add_batch(spark, root, batch.drop("_day"), batch_id, str(folder))
    return f"{folder}/article_signals"


@pytest.fixture(scope="module")
def at_once(spark, sf_small, news, tmp_path_factory):
    return spark.read.parquet(store(spark, sf_small, [(0, news)], tmp_path_factory.mktemp("once")))


def rows(signals):
    return signals.drop("batch", "article_day", *NEXT_DAY).toPandas()


def test_batches_of_whole_days_give_the_signals_of_one_run(spark, sf_small, news, at_once, tmp_path):
    """Fills, changes and carried scores go on from the summaries of earlier days; a replay changes nothing."""
    days = [r[0] for r in news.select("_day").distinct().where("_day IS NOT NULL").orderBy("_day").collect()]
    border = days[len(days) // 2]
    early, late = news.where(F.col("_day") < border), news.where(F.col("_day") >= border)
    path = store(spark, sf_small, [(0, early), (1, late), (1, late)], tmp_path)
    assert_same_bag(rows(spark.read.parquet(path)), rows(at_once))


def test_late_articles_are_added_and_stored_signals_stay(spark, sf_small, news, at_once, tmp_path):
    """Rows of one day arrive in two batches, with some of the first batch repeated in the second."""
    part = F.pmod(F.xxhash64("ticker", "publish_date"), F.lit(3))
    path = store(spark, sf_small, [(0, news.where(part > 0))], tmp_path)
    before = spark.read.parquet(path).toPandas()
    store(spark, sf_small, [(1, news.where(part < 2))], tmp_path)
    after = spark.read.parquet(path)
    assert_same_bag(after.where("batch = 0").toPandas(), before)
    keys = article_signals.ARTICLE
    assert after.groupBy(*keys).count().where("count > 1").isEmpty()
    assert_same_bag(after.select(*keys).toPandas(), at_once.select(*keys).toPandas())


def test_only_the_chosen_days_are_read(spark, news, tmp_path):
    folder, day = str(tmp_path / "landed"), news.agg(F.max("_day")).first()[0]
    article_signals.write_days(news.withColumnRenamed("_day", "article_day").where("article_day IS NOT NULL"), folder, 0)
    read = article_signals.read_days(spark, folder, NEWS_RAW).where(F.col("article_day").isin([day]))
    plan = read._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]")[0]
    assert "article_day" in filters and read.count() == news.where(F.col("_day") == day).count()


def test_a_batch_without_readable_times_stores_nothing(spark, sf_small, news, tmp_path):
    store(spark, sf_small, [(0, news.where("_day IS NULL")), (1, news.limit(0))], tmp_path)
    assert not (tmp_path / "article_signals").exists()
