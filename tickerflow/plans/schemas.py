"""Declared schemas of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """'name type, ...' with flat types only -> StructType (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()]))
    return T.StructType(fields)


TARGET_TABLES = {
    "raw_multi": _schema("payload_id bigint, ticker string, title string, summary string, publisher string, "
                         "link string, publish_date timestamp_ntz, related_tickers string, "
                         "overall_sentiment_score double, overall_sentiment_label string"),
    "raw_headline": _schema("payload_id bigint, ticker string, title string, summary string, publisher string, "
                            "link string, publish_date timestamp, related_tickers string, type string, source string"),
    "raw_search": _schema("payload_id bigint, ticker string, title string, summary string, publisher string, "
                          "link string, publish_date timestamp, type string, related_tickers string, source string"),
    "staged_a": _schema("feed string, ticker string, title string, summary string, publisher string, link string, "
                        "publish_date timestamp_ntz, type string, related_tickers string, source string, "
                        "overall_sentiment_label string, overall_sentiment_score double, summary_sentiment double, "
                        "title_sentiment double, reliability_score double, lexical_diversity double"),
    "news_a": _schema("grp string, ticker string, title string, summary string, publisher string, link string, "
                      "type string, related_tickers string, source string, publish_date timestamp_ntz, "
                      "word_count bigint, lexical_diversity double, reliability_score double, "
                      "textblob_sentiment double, vader_sentiment double, bert_sentiment double, "
                      "bert_confidence double, headline_sentiment double"),
    "quotes": _schema("ticker string, polled_at timestamp_ntz, current_price double, open double, high double, "
                      "low double, volume bigint, previous_close double, percent_difference double"),
    "ratings": _schema("payload_id bigint, symbol string, rating_date date, overall_rating string, "
                       "recommendation string, rating_score bigint, dcf_score bigint, dcf_recommendation string, "
                       "roe_score bigint, roe_recommendation string, roa_score bigint, roa_recommendation string, "
                       "pe_score bigint, pe_recommendation string, pb_score bigint, pb_recommendation string"),
    "analyst": _schema("symbol string, fetch_date date, current_price double, target_high_price double, "
                       "target_low_price double, target_mean_price double, target_median_price double, "
                       "strong_buy bigint, buy bigint, hold bigint, sell bigint, strong_sell bigint"),
    "filings": _schema("ticker string, cik string, form_type string, filing_date date, filing_url string"),
    "filing_history": _schema("ticker string, cik string, form_type string, filing_date date, "
                              "accession_number string, filing_url string"),
    "impact_replies": _schema("ticker string, title string, reply string, replied_at timestamp"),
    "models": _schema("ticker string, intercept double, coef_rating double, coef_analyst double, "
                      "coef_sent double, data_points bigint, last_updated timestamp"),
    "model_metrics": _schema("ticker string, mse double, rmse double, r2 double, rating_mean double, "
                             "rating_std double, analyst_mean double, analyst_std double, sent_mean double, "
                             "sent_std double, data_points bigint, last_updated timestamp"),
    "holdout_predictions": _schema("ticker string, trade_date date, x_sent double, actual double, "
                                   "predicted double, r2 double, mse double"),
    "alerts": _schema("ticker string, notification string, type string, info string, date string, source string"),
    "outbox": _schema("ticker string, info string, subject string, body string"),
    "summaries": _schema("ticker string, title string, publisher string, link string, summary string, "
                         "type string, related_tickers string, category string, publish_date timestamp_ntz"),
}
