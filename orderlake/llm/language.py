"""The language of web pages, from their text, markup, address and host.

Text likelihoods come from three-byte strings counted over documents of known
language.  What a page declares, its address suffix and its host each shift
them; a host with few pages leans on its suffix, and a suffix on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.shared_files import stored

BUCKETS = 4096
#: Three-byte strings of a page that count as independent evidence at most.
EVIDENCE = 30.0
#: Pages' worth of trust in the level above: a suffix for its hosts, all pages for a suffix.
HOST_TRUST, SUFFIX_TRUST, DECLARED_TRUST = 5.0, 20.0, 5.0
#: What begins a hidden part of a page that ends elsewhere than at the next ``>``, and these ends.
_OPENING = re.compile(r"<(script\b|style\b|!--)", re.IGNORECASE)
_CLOSING = {
    "script": re.compile(r"</script\s*>", re.IGNORECASE),
    "style": re.compile(r"</style\s*>", re.IGNORECASE),
    "!--": re.compile("-->"),
}


def visible_text(html: str) -> str:
    """A page without its tags, comments, scripts and styles, each replaced by a space.

    One scan from tag to tag.  A script, style or comment that never ends hides its
    opening tag alone, and a ``<`` without any ``>`` after it is text.
    """
    shown, at, unclosed = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        end = html.find(">", start) + 1
        if not end:
            break
        opening = _OPENING.match(html, start)
        kind = opening[1].lower() if opening else None
        if kind and kind not in unclosed:
            closing = _CLOSING[kind].search(html, opening.end())
            if closing:
                end = closing.end()
            else:
                unclosed.add(kind)
        shown.append(html[at:start])
        at = end
    return " ".join([*shown, html[at:]])


def _counts(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.int64)
    hashed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F) >> 20
    return np.bincount(hashed, minlength=BUCKETS)


def language_profiles(documents: DataFrame, text_column: str, language_column: str) -> dict[str, np.ndarray]:
    """Log probabilities of hashed three-byte strings by language, over all documents.

    Each task adds up its own documents first, so no more than a row for each
    language and bucket leaves it.  Rows without a text or language are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(*batch.columns, strict=True):
                key = language.as_py()
                totals[key] = totals.get(key, 0) + _counts(text.as_py())
        for language, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(buckets)), pa.array(buckets), pa.array(counts[buckets])],
                names=["language", "bucket", "n"],
            )

    rows = documents.select(F.col(language_column).cast("string"), F.col(text_column).cast("string")).dropna()
    counted = rows.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket")
    profiles: dict[str, np.ndarray] = {}
    for language, bucket, n in counted.agg(F.sum("n")).collect():
        profiles.setdefault(language, np.full(BUCKETS, 0.5))[bucket] += n
    return {language: np.log(found / found.sum()) for language, found in sorted(profiles.items())}


def _by_language(languages: list[str], column: Column) -> list[Column]:
    return [F.sum(column[i]).alias(f"n{i}") for i in range(len(languages))]


def page_languages(
    pages: DataFrame, id_column: str, url_column: str, html_column: str, profiles: dict[str, np.ndarray]
) -> DataFrame:
    """The likeliest language of each page: ``id``, ``language``, ``probability`` and ``text_language``.

    ``text_language`` is the likeliest by text alone.  A null or empty page, or
    one without markup or address, is judged by the evidence that is left.
    Repeated rows each count.  Of equally likely languages the first by name wins.  A
    page's time and memory grow with its length alone, however broken its markup is.
    Without ``profiles``, languages are null.
    """
    languages = list(profiles)
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
        F.lower(F.coalesce(F.regexp_extract(F.col(url_column).cast("string"), r"^\w+://([^/:?#]+)", 1), F.lit(""))).alias("host"),
    ).withColumns(
        {
            "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
            "declared": F.lower(
                F.regexp_extract(F.regexp_extract("html", r"(?i)<html\b([^>]*)", 1), r"(?i)\blang\s*=\s*[\"']?([a-z]+)", 1)
            ),
        }
    )
    if not languages:
        nothing = F.lit(None).cast("string")
        return rows.select("id", nothing.alias("language"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_language"))
    table = np.stack([profiles[language] for language in languages], axis=1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column(1):
                counts = _counts(visible_text(html.as_py()))
                found.append(counts @ table * min(1.0, EVIDENCE / max(counts.sum(), 1)))
            columns = [batch.column(i) for i in (0, 2, 3, 4)]
            likelihoods = pa.array([row - row.max() for row in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*columns, likelihoods], names=["id", "host", "suffix", "declared", "text"])

    weighed = rows.mapInArrow(weigh, "id long, host string, suffix string, declared string, text array<double>")
    share = F.transform("text", lambda x: F.exp(x) / F.aggregate("text", F.lit(0.0), lambda total, y: total + F.exp(y)))
    weighed = stored(weighed.withColumn("share", share), "page-evidence")

    each = range(len(languages))
    sums = _by_language(languages, F.col("share"))
    array = lambda: F.array(*(F.coalesce(f"n{i}", F.lit(0.0)) for i in each))
    counted = {
        key: stored(weighed.groupBy(key).agg(*sums).select(key, array().alias(f"{key}_n")), f"{key}-languages")
        for key in ("host", "suffix", "declared")
    }
    overall = stored(weighed.agg(*sums).select(array().alias("all_n")), "all-languages").first()["all_n"]
    total = max(sum(overall), 1e-9)
    joined = weighed
    for key, counts in counted.items():
        joined = joined.join(counts, key)

    def size(name: str) -> Column:
        return F.aggregate(name, F.lit(0.0), lambda a, x: a + x)

    def posterior(i: int) -> Column:
        base = F.lit((overall[i] + 0.5) / (total + 0.5 * len(languages)))
        own = F.col("share")[i]  # a page is no evidence for itself
        without = lambda name: F.greatest(F.col(name)[i] - own, F.lit(0.0))
        others = lambda name: F.greatest(size(name) - 1, F.lit(0.0))
        suffix = (without("suffix_n") + SUFFIX_TRUST * base) / (others("suffix_n") + SUFFIX_TRUST)
        host = (without("host_n") + HOST_TRUST * suffix) / (others("host_n") + HOST_TRUST)
        usual = size("declared_n") / total
        declared = (without("declared_n") + DECLARED_TRUST * usual) / (overall[i] + DECLARED_TRUST)
        return F.col("text")[i] + F.log(host) + F.log(declared)

    names = F.array(*map(F.lit, languages))
    fused = joined.select("id", "text", F.array(*map(posterior, each)).alias("all"))
    best = F.array_max("all")
    return fused.select(
        "id",
        names[F.array_position("all", best).cast("int") - 1].alias("language"),
        (1 / F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
        names[F.array_position("text", F.array_max("text")).cast("int") - 1].alias("text_language"),
    )
