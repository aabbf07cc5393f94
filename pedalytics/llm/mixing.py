"""Mix documents from several sources to target weights by repeating each a random number of times."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.lineage import checkpointed


def poisson_table(mean: float) -> tuple[int, list[float]]:
    """First count worth listing and the distribution function from there on, until it rounds to one."""
    if not mean > 0:
        return 0, [1.0]
    spread = 9 * math.sqrt(mean) + 40
    low = max(0, math.floor(mean - spread))
    counts = np.arange(low, math.ceil(mean + spread) + 1)
    log_p = counts * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in counts])
    total = np.minimum(np.cumsum(np.exp(log_p)), 1.0)
    return low, total[: int(np.searchsorted(total, 1 - 2.0**-53)) + 1].tolist()


def _poisson_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        tables = [poisson_table(mean) for mean in frame["rate"]]
        yield pd.DataFrame({"of": frame["source"], "low": [t[0] for t in tables], "below": [t[1] for t in tables]})


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """Mean number of copies of a document, per source: ``source, characters, share, rate``.

    ``weights`` gives each source's target share of the characters; they are
    scaled to add up to one, and sources without a weight go. By default a
    source's weight is its number of characters to the power ``smoothing``,
    which lifts small sources. Null is a source of its own. The result has as
    many characters as the input, on average.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double"))
    sizes = checkpointed(docs.groupBy("source").agg(size.alias("characters")), "source_sizes")
    if weights is None:
        weight = F.when(F.col("characters") > 0, F.pow("characters", F.lit(smoothing)))
    else:
        weight = F.lit(None).cast("double")
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(value)).otherwise(weight)
    weighed = sizes.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    total = weighed.agg(F.sum("characters"), F.sum(F.when(F.col("characters") > 0, F.col("weight")))).first()
    share = F.col("weight") / F.lit(total[1] or 1.0)
    rate = F.when(F.col("characters") > 0, share * F.lit(total[0] or 0.0) / F.col("characters")).otherwise(0.0)
    return weighed.select("source", "characters", share.alias("share"), rate.alias("rate"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5, seed: int = 0) -> DataFrame:
    """Repeat every document a Poisson-distributed number of times and shuffle all copies.

    The mean is the rate of the document's source (:func:`repetition_rates`),
    so each source's expected share of the characters is its target. A hash
    of the seed, the document's id and its text is the draw that the Poisson
    distribution function turns into a count, so equal input gives equal
    output on any cluster; repeated rows get equal counts. Documents with
    count zero go, and so do sources that hold no character. Columns stay as
    they are, whatever their names. The copies are dealt to tasks, and
    ordered within them, by another hash.
    """
    rates = repetition_rates(docs, weights, smoothing)
    tables = checkpointed(rates.select("source", "rate").mapInPandas(_poisson_tables, "of string, low int, below array<double>"), "repetition_tables")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) / F.lit(2.0**53)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["source"].alias("of_source"), drawn.alias("drawn"))
    count = F.col("low") + F.size(F.filter("below", lambda p: p <= F.col("drawn")))
    counted = rows.join(tables, F.col("of_source").eqNullSafe(F.col("of"))).select("row", count.alias("count"))
    copies = counted.where("count > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col("row.doc_id"), "copy", F.col("row.text"))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*")
