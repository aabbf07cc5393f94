"""Identify the language of texts by the rank order of their most frequent character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalytics.llm.batches import in_small_batches

#: Prediction for texts that are null or have no letter.
UNKNOWN = "und"
#: Length of a profile.
PROFILE = 300
#: Code points looked at together; longer texts are counted in parts of this size.
PART = 1 << 20
#: Bits of a code point.
POINT_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the lower-cased words of a text, each word between two blanks, with their counts.

    An n-gram is coded as one integer of 21 bits per code point.
    """
    found, counts = [], []
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    for at in range(0, len(points), PART):
        part = points[max(at - 2, 0) : at + PART]
        letter = _letters()[part]
        part = np.where(letter, part, ord(" "))
        part = part[letter | np.concatenate([[True], letter[:-1]])]  # one blank for a run of others
        blank = part == ord(" ")
        pairs = part[:-1] | part[1:] << np.uint64(POINT_BITS)
        triples = pairs[:-1] | part[2:] << np.uint64(2 * POINT_BITS)
        codes = np.concatenate([part[~blank], pairs, triples[~blank[1:-1]]])
        own, n = np.unique(codes, return_counts=True)
        found.append(own)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, place = np.unique(np.concatenate(found), return_inverse=True)
    return codes, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go by code."""
    return codes[np.lexsort((codes, -counts))[:PROFILE]]


def learn_profiles(labelled: DataFrame, docs_per_language: int = 5_000) -> dict[str, np.ndarray]:
    """Most frequent n-grams of each language in ``lang``, from rows that have a text and a language.

    At most about ``docs_per_language`` documents of each language are read,
    chosen by a hash of their id. N-grams are counted in the tasks and
    summed by Spark, and only the profiles reach the driver.
    """
    rows = in_small_batches(labelled).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))))
    draw = F.pmod(F.xxhash64(F.lit("language profile"), "doc_id"), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for lang, texts in frame.groupby("lang")["text"]:
                each = [ngrams(t) for t in texts]
                codes, place = np.unique(np.concatenate([c for c, _ in each]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n for _, n in each]), minlength=len(codes))
                yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "n": n.astype(np.int64)})

    counts = rows.where(draw < share[F.col("lang")]).select("lang", "text").mapInPandas(count, "lang string, code long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    best = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    profiles = best.select("lang", "code", "rank").toPandas().sort_values("rank")
    return {lang: own["code"].to_numpy(np.int64).view(np.uint64) for lang, own in sorted(profiles.groupby("lang"))}


class Profiles:
    """Compares documents with language profiles by out-of-place distance."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.codes = np.unique(np.concatenate([profiles[name] for name in self.names] or [np.zeros(0, np.uint64)]))
        # rank of every n-gram in every language; -1 where the profile lacks it
        self.ranks = np.full((len(self.names), len(self.codes) + 1), -1)
        for k, name in enumerate(self.names):
            self.ranks[k, np.searchsorted(self.codes, profiles[name])] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        codes, counts = ngrams(text)
        if not len(codes) or not self.names or codes[-1] == ord(" "):
            return UNKNOWN, 0.0
        top = ranked(codes, counts)
        place = np.searchsorted(self.codes, top)
        place[(place == len(self.codes)) | (self.codes[np.minimum(place, len(self.codes) - 1)] != top)] = len(self.codes)
        rank = self.ranks[:, place]
        apart = np.where(rank < 0, PROFILE, np.abs(rank - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        return self.names[best], 1.0 - float(apart[best]) / (PROFILE * len(top))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its whole text alone.

    A document's most frequent n-grams are compared with each language's:
    the distance adds up how far each n-gram's rank is from its rank in the
    profile, or the profile's length where it is missing. The nearest
    language wins, ties going to the first by name. ``score`` is 1 for
    equal rankings and 0 where nothing matches. Texts that are null or have
    no letter are ``und`` with score 0. Repeated rows each get a result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compare = Profiles(profiles)
        for frame in batches:
            found = [compare.predict(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: dict[str, np.ndarray], least_score: float) -> DataFrame:
    """Rows whose text is in one of the learned languages with at least ``least_score``; columns stay as they are."""

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        compare = Profiles(profiles)
        found = [compare.predict(t) for t in texts]
        return pd.Series([lang != UNKNOWN and score >= least_score for lang, score in found], dtype=bool)

    return in_small_batches(docs).where(known(docs["text"].cast("string")))
