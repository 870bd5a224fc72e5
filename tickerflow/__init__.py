"""tickerflow: market-news, price and filing signals as Spark jobs.

The package turns landed news feeds, intraday quotes, daily bars, analyst
opinions and regulatory filings into per-ticker signals: it flattens and
deduplicates the feeds, scores text against a lexicon, aligns articles with
the price moves that follow them, blends sentiment and financial-health
scores, fits one regression per ticker, ranks tickers, tracks top-10 baskets
and raises watchlist alerts.

Layout:

* ``sources``   - reading tables, payload flattening, CSV/Parquet sinks.
* ``functions`` - column expressions (time, labels, scores, text).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - the end-to-end jobs composed from the operators.
* ``streaming`` - incremental (Structured Streaming) variants.
* ``jobs``      - one callable per named query, taking (spark, data_dir).
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (mapInPandas and pandas
# UDF bodies) are shipped by value, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
