"""Page lead text and summaries against a plain-Python version built on html.parser."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from tests.compare import duck
from tickerflow import jobs

PLACEHOLDER = "No summary available."


class Paragraphs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.skip = 0
        self.depth = 0
        self.current: list[str] = []
        self.paragraphs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "p" and not self.skip:
            self.depth += 1
            self.current = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag == "p" and self.depth and not self.skip:
            self.depth -= 1
            self.paragraphs.append("".join(self.current))

    def handle_data(self, data):
        if self.depth and not self.skip:
            self.current.append(data)


def page_text(html: str) -> str:
    parser = Paragraphs()
    parser.feed(html)
    return " ".join(parser.paragraphs)


def summary(text: str, k: int = 5) -> str:
    sentences = [s.strip() for s in re.split(r"(?<=[.!?])\s+", text)]
    sentences = [s for s in sentences if s]
    terms = [re.findall(r"[^\W_]+", s.lower()) for s in sentences]
    freq: dict[str, int] = {}
    for ts in terms:
        for t in ts:
            freq[t] = freq.get(t, 0) + 1
    scores = [sum(freq[t] for t in ts) / len(ts) if ts else 0.0 for ts in terms]
    best = sorted(range(len(sentences)), key=lambda i: (-scores[i], i))[:k]
    return " ".join(sentences[i] for i in sorted(best))


@pytest.fixture(scope="module")
def expected(sf001):
    links = duck(sf001, "SELECT DISTINCT link FROM news_raw WHERE link IS NOT NULL")
    pages = duck(sf001, """
        SELECT link, http_status, html FROM (
          SELECT *, row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
          FROM news_pages) WHERE rn = 1""").set_index("link")
    out = {}
    for link in links["link"]:
        if link in pages.index and pages.loc[link, "http_status"] == 200 and pages.loc[link, "html"] is not None:
            out[link] = page_text(pages.loc[link, "html"])
        else:
            out[link] = None
    return out


def test_page_lead_text(spark, sf001, expected):
    got = jobs.page_lead_text(spark, sf001).toPandas().set_index("link")["lead"].to_dict()
    assert set(got) == set(expected)
    for link, text in expected.items():
        want = PLACEHOLDER if text is None else (text[:500] + "..." if len(text) > 500 else text)
        assert got[link] == want, link


def test_summarize_pages(spark, sf001, expected):
    got = jobs.summarize_pages(spark, sf001).toPandas().set_index("link")["summary"].to_dict()
    assert set(got) == set(expected)
    for link, text in expected.items():
        want = PLACEHOLDER if text is None else summary(text)
        assert got[link] == want, link


def test_summarize_news_feed_keeps_every_tracked_headline_row(spark, sf001):
    got = jobs.summarize_news_feed(spark, sf001).toPandas()
    want = duck(sf001, """SELECT count(*) AS n FROM news_raw n JOIN tickers t ON t.ticker = n.ticker
                          WHERE n.feed = 'headline'""")["n"][0]
    assert len(got) == want
    kinds = duck(sf001, "SELECT ticker, kind FROM tickers").set_index("ticker")["kind"]
    assert (got["category"] == got["ticker"].map(lambda t: "General" if kinds[t] == "index" else "Tech")).all()
    assert not got["summary"].isna().any()
    assert isinstance(got, pd.DataFrame)
