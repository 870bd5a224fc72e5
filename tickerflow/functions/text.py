"""Text scoring as Spark expressions.

Tokens meet the sentiment lexicon in an equality join, so a lexicon of any
size works: Spark broadcasts a small one and shuffles a large one. Only the
tokens found there are gathered for each distinct text, in their order, and
folded into its scores; texts themselves never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lexicon tokens: maximal runs of Unicode letters, digits and apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}']+"
# Words for counting: maximal runs of non-white-space (Unicode white space,
# the no-break space included).
WORD_PATTERN = r"(?U)\S+"

NEGATED_POLARITY_FACTOR = -0.5
NEGATED_VALENCE_FACTOR = -0.74
COMPOUND_ALPHA = 15.0
NEGATION_SPAN = 3

def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lexical_diversity(text: Column) -> Column:
    w = words(text)
    return F.when(F.size(w) > 0, F.size(F.array_distinct(w)) / F.size(w)).otherwise(F.lit(0.0))


def text_key(text: Column) -> Column:
    """Stands for a text in joins; equal texts have equal keys."""
    return F.md5(text)


def _fold_scores(hits: Column) -> Column:
    """struct(polarity, compound) of a text's lexicon hits, sorted by ``pos``, their place among its tokens."""
    def step(acc, h):
        matched = ~h["neg"]
        since = h["pos"] - acc["negator"]
        pol = h["polarity"] * F.when(since == 1, F.lit(NEGATED_POLARITY_FACTOR)).otherwise(F.lit(1.0))
        val = h["valence"] * F.when(since <= NEGATION_SPAN, F.lit(NEGATED_VALENCE_FACTOR)).otherwise(F.lit(1.0))
        return F.struct(
            F.when(matched, acc["sp"] + pol).otherwise(acc["sp"]).alias("sp"),
            F.when(matched, acc["sv"] + val).otherwise(acc["sv"]).alias("sv"),
            F.when(matched, acc["n"] + 1).otherwise(acc["n"]).alias("n"),
            F.when(matched, acc["negator"]).otherwise(h["pos"]).alias("negator"))

    zero = F.struct(F.lit(0.0).alias("sp"), F.lit(0.0).alias("sv"), F.lit(0).alias("n"),
                    F.lit(-NEGATION_SPAN - 1).alias("negator"))

    def finish(acc):
        n, sv = acc["n"], acc["sv"]
        return F.struct(
            F.when(n > 0, acc["sp"] / n).otherwise(F.lit(0.0)).alias("polarity"),
            F.when(n > 0, sv / F.sqrt(sv * sv + F.lit(COMPOUND_ALPHA))).otherwise(F.lit(0.0)).alias("compound"))

    return F.aggregate(hits, zero, step, finish)


def text_scores(texts: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``text_key, polarity, compound`` for each distinct text that has a lexicon token.

    ``texts`` has one column, and ``keys`` if texts are to be told apart by
    them as well. Repeated texts have the same hits at the same places, so they
    fall together before the shuffle.

    polarity: mean polarity of matched tokens (lexicon tokens that are not
    negators), a token right after a negator counting x -0.5.
    compound: valence sum s, a token within three tokens after a negator
    counting x -0.74; s / sqrt(s^2 + 15).
    """
    entries = lexicon.where(F.col("token").isNotNull()).select(
        "token", F.col("polarity").cast("double").alias("polarity"), F.col("valence").cast("double").alias("valence"),
        F.coalesce("is_negator", F.lit(False)).alias("neg"))
    text = F.col("text")
    found = (texts.toDF(*keys, "text").where(text.isNotNull())
             .select(*keys, text_key(text).alias("text_key"), F.posexplode(tokens(text)).alias("pos", "token"))
             .join(entries, "token"))
    hits = found.groupBy(*keys, "text_key").agg(
        F.collect_set(F.struct("pos", "polarity", "valence", "neg")).alias("hits"))
    return (hits.select(*keys, "text_key", _fold_scores(F.array_sort("hits")).alias("scores"))
            .select(*keys, "text_key", "scores.polarity", "scores.compound"))


def score_text(df: DataFrame, scores: DataFrame, text_col: str, polarity: str | None = None,
               compound: str | None = None) -> DataFrame:
    """Add the polarity and/or compound of one text column from :func:`text_scores`; 0 without a match."""
    found = scores.select(F.col("text_key").alias("_found"), F.struct("polarity", "compound").alias("_scores"))
    out = df.withColumn("_key", text_key(F.col(text_col))).join(found, F.col("_key") == F.col("_found"), "left")
    for name, score in ((polarity, "polarity"), (compound, "compound")):
        if name:
            out = out.withColumn(name, F.coalesce(F.col("_scores")[score], F.lit(0.0)))
    return out.drop("_key", "_found", "_scores")


def score_article_texts(df: DataFrame, lexicon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All text scores an article needs.

    Adds title_polarity, title_compound, summary_polarity, summary_compound,
    word_count and lexical_diversity (of the summary). Scores meet their
    articles by ``keys``, which are never NULL and shared by few articles: rows
    that are already dealt out by them do not move.
    """
    texts = df.select(*keys, F.explode(F.array("title", "summary")))
    score = F.struct("text_key", F.struct("polarity", "compound"))
    scores = text_scores(texts, lexicon, keys).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(score)).alias("_scores"))
    scored = df.join(scores, list(keys), "left")
    for c in ("title", "summary"):
        found = F.try_element_at(F.col("_scores"), text_key(F.col(c)))
        scored = scored.withColumns({f"{c}_{s}": F.coalesce(found[s], F.lit(0.0)) for s in ("polarity", "compound")})
    scored = scored.withColumn("_words", words(F.col("summary")))
    scored = scored.withColumn("word_count", F.size("_words").cast("long")).withColumn(
        "lexical_diversity", F.when(F.size("_words") > 0, F.size(F.array_distinct("_words")) / F.size("_words"))
        .otherwise(F.lit(0.0)))
    return scored.drop("_words", "_scores")


def reliability(polarity_value: Column) -> Column:
    return F.greatest(F.lit(0.0), 1 - F.abs(polarity_value))


# --- the same scoring rules in DuckDB SQL, for the expected-result statements ------------------
# ``texts`` must be a CTE with one column ``text``; these CTEs add
# ``text_scores(text, polarity, compound)`` by unnesting tokens with positions,
# an independent relational formulation of the array code above.

UNICODE_WHITE_SPACE_SQL = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

TEXT_SCORES_SQL_CTE = r"""
token_rows AS (
  SELECT text, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
  FROM (SELECT text, regexp_extract_all(lower(text), '[\pL\pN'']+') AS toks FROM texts)
),
token_hits AS (
  SELECT t.text, t.pos, l.polarity, l.valence, coalesce(l.is_negator, false) AS neg, l.token IS NOT NULL AS known
  FROM token_rows t LEFT JOIN lexicon l ON l.token = t.tok
),
token_context AS (
  SELECT *, coalesce(lag(neg) OVER (PARTITION BY text ORDER BY pos), false) AS after_negator,
         coalesce(bool_or(neg) OVER (PARTITION BY text ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false)
           AS near_negator
  FROM token_hits
),
matched AS (
  SELECT text,
         avg(polarity * CASE WHEN after_negator THEN -0.5 ELSE 1 END) AS polarity,
         sum(valence * CASE WHEN near_negator THEN -0.74 ELSE 1 END) AS s
  FROM token_context WHERE known AND NOT neg GROUP BY text
),
text_scores AS (
  SELECT x.text, coalesce(m.polarity, 0.0) AS polarity,
         CASE WHEN m.s IS NULL THEN 0.0 ELSE m.s / sqrt(m.s * m.s + 15) END AS compound
  FROM texts x LEFT JOIN matched m USING (text)
)"""
