"""Landed provider responses as semi-structured records, with the unusable ones set aside.

Each response is parsed once into a VARIANT value, so records keep their
nested structure whatever a provider adds to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import stored
from tickerflow.sources.payloads import SERIES_KEYS

# Where the records of a response are, by its kind.
LISTS = {"multi_feed": "$.feed", "search_feed": "$.articles", "headline_feed": "$", "ratings": "$"}


def json_value(text: Column) -> Column:
    """``text`` as a VARIANT if the whole of it is one JSON value, else NULL.

    Spark's parser stops after the first value; inside both kinds of brackets,
    anything behind that value is an error or a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone & named.isNotNull(), F.try_variant_get(named, "$.value", "variant"))


def records_of(kind: Column, value: Column) -> Column:
    """The records in a response of a kind, as an array of VARIANT; a part that is missing has none.

    Members of an object become records with their ``key`` and ``value``. A
    response of any other kind is one record.
    """
    part = lambda path, shape: F.try_variant_get(value, path, shape)
    members = lambda path: F.transform(F.map_entries(part(path, "map<string, variant>")), F.to_variant_object)
    trends = F.flatten(F.transform(part("$.quoteSummary.result", "array<variant>"), lambda result: F.coalesce(
        F.try_variant_get(result, "$.recommendationTrend.trend", "array<variant>"), F.array().cast("array<variant>"))))
    series = F.concat(*[F.coalesce(members(f"$['{key}']"), F.array().cast("array<variant>")) for key, _ in SERIES_KEYS])
    chosen = F.when(kind == "analyst_trend", trends).when(kind == "price_series", series)
    chosen = chosen.when(kind == "submissions", part("$.filings.recent.accessionNumber", "array<variant>"))
    chosen = chosen.when(kind == "filer_directory", members("$"))
    for name, path in LISTS.items():
        chosen = chosen.when(kind == name, part(path, "array<variant>"))
    return F.coalesce(F.when(kind.isin("analyst_trend", "price_series", "submissions", "filer_directory", *LISTS), chosen)
                      .otherwise(F.array(value)), F.array().cast("array<variant>"))


def load_records(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Write all records to ``records`` and unusable responses to ``quarantine``, both under ``folder``.

    Returns ``payload_id, kind, outcome, n_records``: ``invalid`` if a response
    isn't one JSON value, ``empty`` if it has no records, else ``loaded``.
    Raises an error if the two tables don't add up to the input.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # such objects are valid; the last value counts
    about = ["payload_id", "kind", "subject", "fetched_at"]
    parsed = payloads.select(*about, "payload", json_value(F.col("payload")).alias("value"))
    records = F.when(F.col("value").isNotNull(), records_of(F.col("kind"), F.col("value")))
    n_records = F.coalesce(F.size("records"), F.lit(0)).cast("long")
    parsed = parsed.withColumn("records", records).withColumn("n_records", n_records)
    outcome = F.when(F.col("value").isNull(), "invalid").when(F.col("n_records") == 0, "empty").otherwise("loaded")
    parsed = parsed.withColumn("outcome", outcome)
    parsed = parsed.withColumn("payload", F.when(F.col("outcome") != "loaded", F.col("payload"))).drop("value")
    parsed = stored(parsed, "parsed_payloads")

    (parsed.where("outcome = 'loaded'").select(*about, F.posexplode("records").alias("position", "record"))
     .write.parquet(f"{folder}/records"))
    parsed.where("outcome <> 'loaded'").select(*about, "outcome", "payload").write.parquet(f"{folder}/quarantine")
    loaded = spark.read.parquet(f"{folder}/records").select("payload_id").distinct().count()
    aside, landed = spark.read.parquet(f"{folder}/quarantine").count(), payloads.count()
    if loaded + aside != landed:
        raise RuntimeError(f"{landed} responses landed, but {loaded} were loaded and {aside} set aside")
    return parsed.select("payload_id", "kind", "outcome", "n_records")
