"""The language of web pages from all the evidence they carry.

For each language, these are multiplied: the likelihood of the visible text under character models; how
often pages of that language declare what this page declares in its markup; how often they have its
address suffix; and how common the language is on its host. Host shares are smoothed by those of the
registered domain, and these by the share in all pages. All shares are sums of what the texts alone
say, grouped over all pages, without the page itself.
"""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.char_ngrams import SYMBOLS, losses, ngrams
from stationlake.session import checkpoint_root

ORDER = 3
#: A text's first characters count in full. Of those that follow, one in ``ORDER`` does, as n-grams overlap.
FULL_CHARACTERS = 40
#: Pages that a wider group's shares are worth in a narrower one.
SMOOTHING = 4.0

MARKUP = regex.compile(r"(?is)<(script|style)\b(?:.*?</\1\s*>|.*\Z)|<!--(?:.*?-->|.*\Z)|<[^<>]*>")


def visible_text(page: str | None) -> str:
    return html.unescape(MARKUP.sub(" ", page or ""))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their losses by n-gram, counted over all texts that have a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(SYMBOLS**ORDER, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                for grams in ngrams(text.as_py(), ORDER):
                    counts[lang] += np.bincount(grams, minlength=SYMBOLS**ORDER)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], names=["lang", "gram", "n"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    found = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = {lang: np.zeros(SYMBOLS**ORDER, np.int64) for lang in sorted(found.lang.unique())}
    for lang, own in found.groupby("lang"):
        counts[lang][own.gram] = own.n
    return list(counts), np.array([losses(n, ORDER) for n in counts.values()])


def text_evidence(page: str | Column, models: np.ndarray) -> Column:
    """Log-likelihoods of a page's visible text, one for each language; equal for pages without text."""

    @F.arrow_udf("array<double>")
    def weigh(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages:
            total, size = np.zeros(len(models)), 0
            for grams in ngrams(visible_text(page.as_py()), ORDER):
                total += models[:, grams].sum(1, dtype=np.float64)
                size += len(grams)
            weight = min(size, FULL_CHARACTERS) + max(size - FULL_CHARACTERS, 0) / ORDER
            rows.append((-total / max(size, 1) * weight).tolist())
        return pa.array(rows, pa.list_(pa.float64()))

    return weigh(page)


def page_languages(pages: DataFrame, languages: list[str], models: np.ndarray, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, language, confidence, text_language`` for each page.

    Null or malformed addresses and markup without a declared language count as a value of their own.
    Equal languages go to the first in alphabetical order. Without any language to choose from the
    result is null.
    """
    checkpoint_root(pages.sparkSession)
    if not languages:
        return pages.select(F.col(id_col).alias("page_id"), *(F.lit(None).cast(t).alias(n) for n, t in (("language", "string"), ("confidence", "double"), ("text_language", "string"))))
    each = range(len(languages))
    page = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        text_evidence(F.col(html_col), models).alias("text"),
        F.lower(F.regexp_extract(page, r"(?i)<html\b[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    top = F.array_max("text")
    chance = F.transform("text", lambda x: F.exp(x - top))
    total = F.aggregate(chance, F.lit(0.0), lambda a, x: a + x)
    rows = rows.withColumn("share", F.transform(chance, lambda x: x / total)).checkpoint()

    sums = [F.sum(F.col("share")[i]) for i in each]
    everywhere = [x or 0.0 for x in rows.agg(*sums).first()]
    for key in ("declared", "suffix", "domain", "host"):
        rows = rows.join(rows.groupBy(key).agg(F.array(*sums).alias(f"by_{key}")), key)

    def others(key: str, i: int) -> Column:
        return F.greatest(F.col(f"by_{key}")[i] - F.col("share")[i], F.lit(0.0))

    def fused(i: int) -> Column:
        prior = F.lit((everywhere[i] + 1) / (sum(everywhere) + len(languages)))
        for key in ("domain", "host"):
            prior = (others(key, i) + SMOOTHING * prior) / (sum((others(key, j) for j in each), F.lit(0.0)) + SMOOTHING)
        evidence = F.col("text")[i] + F.log(prior)
        for key in ("declared", "suffix"):
            evidence += F.log((others(key, i) + 0.5) / F.lit(everywhere[i] + 1))
        return evidence

    scored = rows.select("page_id", "text", F.array(*(fused(i) for i in each)).alias("fused"))
    names = F.array(*map(F.lit, languages))
    best = F.array_max("fused")
    confidence = 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    choice = lambda column: names[(F.array_position(column, F.array_max(column)) - 1).cast("int")]
    return scored.select("page_id", choice("fused").alias("language"), confidence.alias("confidence"), choice("text").alias("text_language"))
