"""Incremental jobs on Structured Streaming.

Landed tables are read as file streams and processed with
``trigger(availableNow=True)``, so each call processes what has arrived
since the last run and stops; progress lives in a checkpoint folder, so a
restart resumes where the last run committed.

Which keys were appended before is kept as streaming state in the checkpoint,
so no batch reads the stored table. Each micro-batch is written to a folder
of its own, which a replay after a failure replaces. Late rows are accepted
whenever their key is new. Signals need whole days, so a batch reads the landed
news of its own days again, and of other days one summary row per ticker. For state that outgrows memory, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from tickerflow.streaming.jobs import archive_filings, article_signals, ingest_news, watchlist_alerts

__all__ = ["archive_filings", "article_signals", "ingest_news", "watchlist_alerts"]
