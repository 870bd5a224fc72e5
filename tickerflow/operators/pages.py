"""Article pages: lead text and extractive summaries.

Pages are reduced to paragraph text with regular expressions (scripts and
styles removed first, since they may contain ``<p>``).  A page is summarised
where it lies: its terms are counted and its sentences scored in one pass over
its text, without a shuffle.
"""

from __future__ import annotations

import html as _html
import re
from collections import Counter
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


PLACEHOLDER = "No summary available."
LEAD_LIMIT = 500
SUMMARY_SENTENCES = 5
TERM = re.compile(r"[^\W_]+")
# A paragraph may lack its end tag: the next block then ends it.
PARAGRAPH_END = (r"</p\s*>|<(?:p|div|h[1-6]|ul|ol|table|section|footer|nav)\b"
                 r"|</(?:div|body|html|article|section|main|td|li)\b|\z")
SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+")


@F.pandas_udf(StringType())
def unescape_entities(text: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric)."""
    return text.map(lambda s: None if s is None else _html.unescape(s))


def paragraph_text(raw_html):
    """Paragraph text outside script and style blocks, inner tags removed, joined by spaces."""
    no_code = F.regexp_replace(raw_html, r"(?is)<script\b.*?</script\s*>", "")
    no_code = F.regexp_replace(no_code, r"(?is)<style\b.*?</style\s*>", "")
    no_code = F.regexp_replace(no_code, r"(?s)<!--.*?-->", "")
    paras = F.regexp_extract_all(no_code, F.lit(rf"(?is)<p\b[^>]*>(.*?)(?={PARAGRAPH_END})"), 1)
    stripped = F.transform(paras, lambda p: F.regexp_replace(p, r"(?s)<[^>]*>", ""))
    return unescape_entities(F.array_join(stripped, " "))


def page_texts(news: DataFrame, pages: DataFrame) -> DataFrame:
    """Per distinct article link: its chosen page's paragraph text, or NULL when unusable."""
    links = news.where(F.col("link").isNotNull()).select("link").distinct()
    chosen = _latest_page(pages)
    usable = chosen.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    texts = usable.select("link", paragraph_text(F.col("html")).alias("text"))
    return links.join(texts, "link", "left")


def _latest_page(pages: DataFrame) -> DataFrame:
    """Latest fetch per link, ties broken by the greater html."""
    ranked = pages.where(F.col("link").isNotNull()).withColumn("_rn", F.row_number().over(
        Window.partitionBy("link").orderBy(F.col("fetched_at").desc(), F.col("html").desc_nulls_last())))
    return ranked.where(F.col("_rn") == 1).select("link", "http_status", "html")


def page_lead_text(texts: DataFrame, limit: int = LEAD_LIMIT) -> DataFrame:
    cut = F.when(F.length("text") > limit, F.concat(F.substring("text", 1, limit), F.lit("..."))) \
        .otherwise(F.col("text"))
    return texts.select("link", F.when(F.col("text").isNull(), F.lit(PLACEHOLDER)).otherwise(cut).alias("lead"))


def summarize_pages(texts: DataFrame, k: int = SUMMARY_SENTENCES) -> DataFrame:
    """The k sentences of highest mean in-page term frequency, in page order."""
    @F.pandas_udf(StringType())
    def summary(pages: pd.Series) -> pd.Series:
        return pages.map(lambda text: None if text is None else leading_sentences(text, k))

    return texts.select("link", F.coalesce(summary("text"), F.lit(PLACEHOLDER)).alias("summary"))


def leading_sentences(text: str, k: int) -> str:
    sentences = [s for s in map(str.strip, SENTENCE_BREAK.split(text)) if s]
    terms = [TERM.findall(s.lower()) for s in sentences]
    times = Counter(chain.from_iterable(terms))
    score = [sum(times[t] for t in own) / len(own) if own else 0.0 for own in terms]
    best = sorted(range(len(sentences)), key=lambda i: (-score[i], i))[:k]
    return " ".join(sentences[i] for i in sorted(best))
