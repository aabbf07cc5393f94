"""Rule-based quality filter: repetition counts, and how far a text is from ordinary text of any known language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.operators.lineage import checkpointed

WHITE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
#: Kinds of characters; what none of them matches counts as other.
CHARACTER_CLASSES = ("[a-z]", "[A-Z]", r"[\p{L}&&[^a-zA-Z]]", "[0-9]", r"[ \t-\r]", "[.,;:'()-]", r"[!?\"]")
WHITE_CLASS = 4
#: A common word is in this share of a language's documents at least.
MIN_SHARE = 0.2


def common_words(docs: DataFrame, per_language: int, min_documents: int) -> dict[str, list[str]]:
    """The words that most documents of each language contain, from all labelled texts.

    Languages with fewer than ``min_documents`` documents are left out. A
    language written without blanks has no such words, and an empty list.
    Counts are summed before they are shuffled, and at most
    ``per_language`` words of each language are returned.
    """
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), WHITE + "+"))
    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), words.alias("words"))
    # The empty word stands for the document itself.
    listed = F.array_union("words", F.array(F.lit("")))
    counts = labelled.select("lang", F.explode(listed).alias("word")).groupBy("lang", "word").count()
    counts = counts.where(F.col("word").rlike(r"^\p{L}*$"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    first = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language + 1)
    found: dict[str, list[str]] = {}
    documents = 0
    for row in first.orderBy("lang", "place").collect():
        if row["word"] == "" and row["count"] >= min_documents:
            found[row["lang"]], documents = [], row["count"]
        elif row["lang"] in found and row["count"] >= documents * MIN_SHARE:
            found[row["lang"]].append(row["word"])
    return found


def _measure(docs: DataFrame) -> DataFrame:
    """Counts of every text, with its histograms of character classes and of common words."""
    texts = docs.select(F.col("doc_id"), F.col("lang").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", WHITE + "+"), "")).withColumn("n", F.size("words"))
    starts = F.when(F.col("n") > 2, F.sequence(F.lit(0), F.col("n") - 3)).otherwise(F.array().cast("array<int>"))
    word = lambda i: F.get("words", i)
    windows = split.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    return ordered


def _repeated_words(ordered: Column) -> Column:
    """Words covered by three-word windows that occur twice or more, from the windows ordered by hash."""
    same = lambda w, i, step: F.coalesce(F.get(ordered, i + step)["hash"] == w["hash"], F.lit(False))
    twice = F.filter(ordered, lambda w, i: same(w, i, 1) | same(w, i, -1))
    places = F.array_sort(F.transform(twice, lambda w: w["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    step = lambda seen, at: F.struct(at.alias("last"), (seen["covered"] + F.least(F.lit(3), at - seen["last"])).alias("covered"))
    return F.coalesce(F.aggregate(places, start, step)["covered"], F.lit(0))


def measures(docs: DataFrame, listed: list[str]) -> DataFrame:
    """One row per document: its counts and its histograms of character classes and of ``listed`` words, from the whole text."""
    text, words = F.col("text"), F.col("words")
    rests = [text]  # classes share no character, so each is counted in what the ones before it left
    for characters in CHARACTER_CLASSES:
        rests.append(F.regexp_replace(rests[-1], characters + "+", ""))
    symbols = F.length(rests[1]) - F.length(F.regexp_replace(rests[1], SYMBOLS, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    classes = [F.length(before) - F.length(after) for before, after in zip(rests, rests[1:])]
    common = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(*listed))
    counted = _measure(docs).select(
        "doc_id", "lang", F.col("n").alias("n_words"),
        symbols.alias("n_symbols"), lines.alias("lines"), _repeated_words(F.col("ordered")).alias("n_repeat_words"),
        F.length(text).alias("length"), F.array(*classes).alias("classes"), common.alias("common"),
    )
    of_word = F.transform(F.array(*map(F.lit, listed)).cast("array<string>"), lambda w: F.size("common") - F.size(F.array_remove("common", w)))
    other = F.col("length") - F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    return counted.select(
        "doc_id", "lang", "n_words", (F.col("length") - F.get("classes", F.lit(WHITE_CLASS))).alias("word_chars"), "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), "n_repeat_words", "length",
        F.concat("classes", F.array(other)).alias("classes"),
        F.concat(of_word, F.array(F.col("n_words") - F.size("common"))).alias("common"),
    )


#: Histogram columns, with the column that holds their total.
HISTOGRAMS = {"classes": "length", "common": "n_words"}


def language_references(measured: DataFrame, languages: list[str], sizes: dict[str, int], min_words: int) -> dict[str, dict[str, list[float]]]:
    """Typical histograms of each language: the median share of every entry, scaled to add up to one.

    All documents of the language with at least ``min_words`` words count.
    Medians keep junk from shifting the reference. There is one result row
    for each of ``languages`` at most; ``sizes`` tells how many entries
    each histogram has.
    """
    shares = [
        F.percentile_approx(F.get(name, F.lit(k)) / F.col(total), 0.5, 1000).alias(f"{name}_{k}")
        for name, total in HISTOGRAMS.items() for k in range(sizes[name])
    ]
    rows = measured.where(F.col("lang").isin(*languages) & (F.col("n_words") >= max(min_words, 1))).groupBy("lang").agg(*shares).collect()
    found = {}
    for row in rows:
        typical = {name: [row[f"{name}_{k}"] for k in range(size)] for name, size in sizes.items()}
        found[row["lang"]] = {name: [x / (sum(shares) or 1.0) for x in shares] for name, shares in typical.items()}
    return found


def jensen_shannon(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between a histogram of counts and a reference distribution."""
    term = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    both = lambda n, q: (term(n / total, (n / total + q) / 2) + term(q, (n / total + q) / 2)) / 2
    divergence = F.aggregate(F.zip_with(counts, F.array(*map(F.lit, reference)), both), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def judge(
    docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_class_distance: float = 0.185, max_word_distance: float = 0.23,
    words_per_language: int = 20, min_documents: int = 100,
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept``, one
    row per input row. A text fails the base rules with fewer than
    ``min_words`` words, or if more than the share ``max_repeated`` of them
    is in three-word windows that occur twice or more. Other texts go if
    they diverge from every language in both respects: characters by class
    and common words, each as the Jensen-Shannon distance to the nearest
    language's reference.

    References and common words are learned for every value of ``lang`` with
    at least ``min_documents`` documents. A text labelled with a language
    that has no reference doesn't go for its distance, and both distances
    are null; so it is for all texts if there is no reference at all. A text
    without a label is compared with all languages. A null text counts as
    empty.
    """
    common = common_words(docs, words_per_language, min_documents)
    listed = sorted({word for words in common.values() for word in words})
    measured = checkpointed(measures(docs, listed), "text_measures")
    sizes = {"classes": len(CHARACTER_CLASSES) + 1, "common": len(listed) + 1}
    references = language_references(measured, list(common), sizes, min_words) if common else {}
    comparable = (F.col("n_words") >= max(min_words, 1)) & (F.col("lang").isNull() | F.col("lang").isin(*references))

    def distance(name: str, languages: list[str]) -> Column:
        to_each = [jensen_shannon(F.col(name), F.col(HISTOGRAMS[name]), references[lang][name]) for lang in languages]
        return F.when(comparable, F.array_min(F.array(*to_each)) if to_each else F.lit(None).cast("double"))

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    with_words = [lang for lang in references if common[lang]]
    far = F.col("class_distance") > max_class_distance
    strange = far & (F.col("word_distance") > max_word_distance) if with_words else far
    counts = [F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    scored = measured.select(
        "doc_id", *counts, failed.alias("base_failed"),
        distance("classes", list(references)).alias("class_distance"), distance("common", with_words).alias("word_distance"),
    )
    return scored.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))
