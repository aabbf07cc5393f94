"""Remove lines that repeat an earlier line of the corpus, exactly or but for one edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalytics.operators.lineage import checkpointed

#: Where a line stands; structs compare by their fields in this order.
PLACE = ("doc_id", "text_key", "line_no")
#: A character that makes a line more than blank.
INK = r"[^\s\p{Z}]"


def _units(line: Column, min_units: int) -> Column:
    """What an edit changes: a word in lines of ``min_units`` words or more, and a character in others."""
    words = F.split(line, " ", -1)
    return F.when(F.size(words) >= min_units, words).otherwise(F.regexp_extract_all(line, F.lit("(?s)."), F.lit(0)))


def _hash(text: Column) -> Column:
    """128 bits from two hashes with different seeds."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _lines(docs: DataFrame, min_units: int) -> DataFrame:
    """One row per line that isn't blank, with hashes of all of it and of its beginning and end.

    ``head`` and ``tail`` cover the line's halves. ``spare`` is the half that
    it would share with a line one unit shorter and that differs from both.
    All three are null for lines of fewer than ``min_units`` units.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    lines = lines.where(F.col("line").rlike(INK)).select(*PLACE, "line", _units(F.col("line"), min_units).alias("units")).withColumn("n", F.size("units"))
    half = F.floor(F.col("n") / 2).cast("int")
    first = lambda k: F.xxhash64(F.slice("units", F.lit(1), k))
    last = lambda k: F.xxhash64(F.slice("units", F.col("n") - k + 1, k))
    spare = F.when(F.col("n") % 2 == 0, first(half - 1)).otherwise(last(half))
    long = lambda part: F.when(F.col("n") >= min_units, part)
    return lines.select(
        *PLACE, _hash(F.col("line")).alias("hash"),
        long(first(half)).alias("head"), long(last(F.col("n") - half)).alias("tail"), long(spare).alias("spare"),
    )


def _candidates(distinct: DataFrame) -> DataFrame:
    """Distinct lines that share a half with another one; all lines one edit apart are among them."""
    halves = distinct.where("head is not null").select("place", "hash", F.explode(F.array("head", "tail", "spare")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    return halves.join(shared, "half", "left_semi").select("place.*", "hash").distinct()


def _texts(docs: DataFrame, places: DataFrame, min_units: int) -> DataFrame:
    """The lines at ``places`` with their hashes and units."""
    wanted = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("line_no", "hash")).alias("wanted"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines")).join(wanted, ["doc_id", "text_key"])
    each = lines.select("doc_id", "text_key", F.explode(F.transform("wanted", lambda w: F.struct(w["line_no"], w["hash"], F.get("lines", w["line_no"]).alias("line")))).alias("at"))
    return each.select("doc_id", "text_key", "at.line_no", "at.hash", _units(F.col("at.line"), min_units).alias("units")).dropDuplicates([*PLACE])


def _variants(lines: DataFrame) -> DataFrame:
    """Every line with each one of its units deleted, and the line itself, as hashed keys.

    The hash of a sequence of units is the exclusive-or of their hashes with
    their positions, so running totals give all variants of a line in one
    pass, however long it is. Keys of role ``same`` also hold the deleted
    position and match lines with one unit replaced. Keys of roles
    ``longer`` and ``whole`` match a line with one unit more.
    """
    words = lines.select(*PLACE, F.posexplode("units").alias("at", "word"))
    line = Window.partitionBy(*PLACE)
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, moved = F.xxhash64("word", "at"), F.xxhash64("word", F.col("at") - 1)
    words = words.select(*PLACE, "at", here.alias("here"), moved.alias("moved"))
    totals = words.select(
        "*", F.bit_xor("here").over(so_far).alias("before"), F.bit_xor("moved").over(so_far).alias("moved_before"),
        F.bit_xor("moved").over(line).alias("moved_all"), F.count("*").over(line).alias("n"),
    )
    without = F.col("before").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("moved_all")).bitwiseXOR(F.col("moved_before"))
    role = lambda name, *key: F.struct(F.xxhash64(*key).alias("key"), F.lit(name).alias("role"))
    deleted = F.array(role("same", without, "n", "at"), role("longer", without, F.col("n") - 1))
    whole = F.array(role("whole", "before", "n"))
    keys = F.when(F.col("at") == F.col("n") - 1, F.concat(deleted, whole)).otherwise(deleted)
    return totals.select(F.struct(*PLACE).alias("place"), F.explode(keys).alias("variant")).select("place", "variant.*")


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays are equal but for one element replaced, added or left out."""
    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), F.lit(False))
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    longer, shorter = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))
    return (longer - shorter <= 1) & (shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= longer - 1)


def _near_repeats(docs: DataFrame, distinct: DataFrame, min_units: int) -> DataFrame:
    """Distinct lines with an earlier line one edit apart."""
    lines = checkpointed(_texts(docs, _candidates(distinct), min_units), "candidate_lines")
    variants = _variants(lines)
    first = lambda *roles: F.min(F.when(F.col("role").isin(*roles), F.col("place")))
    groups = variants.groupBy("key").agg(first("same").alias("same"), first("longer").alias("longer"), first("whole").alias("whole"), F.count("*").alias("n"))
    partner = F.when(F.col("role") == "same", F.col("same")).when(F.col("role") == "longer", F.col("whole")).otherwise(F.col("longer"))
    pairs = variants.join(groups.where("n > 1"), "key").select("place", partner.alias("earlier")).where("earlier < place").distinct()
    text = lines.select(F.struct(*PLACE).alias("place"), "hash", "units")
    checked = (
        pairs.join(text, "place").join(text.select("place", "units").toDF("earlier", "earlier_units"), "earlier")
        .where(_one_edit_apart(F.col("units"), F.col("earlier_units")))
    )
    return checked.select("hash").distinct()


def repeated_lines(docs: DataFrame, min_units: int = 8) -> DataFrame:
    """Lines to remove, as ``(doc_id, text_key, line_no)``: those with an equal or nearly equal line before them.

    See :func:`drop_repeated_lines` for the rules.
    """
    lines = checkpointed(_lines(docs, min_units), "lines")
    first = lines.groupBy("hash", "head", "tail", "spare").agg(F.min(F.struct(*PLACE)).alias("place"), F.count("*").alias("n"))
    first = checkpointed(first, "distinct_lines")
    near = checkpointed(_near_repeats(docs, first, min_units), "near_repeats")
    kept = first.where("n > 1").select("hash", F.struct("place.*").alias("place")).join(near, "hash", "left_anti")
    again = lines.select(*PLACE, "hash").join(kept, "hash").where(F.struct(*PLACE) > F.col("place")).select(*PLACE)
    return again.unionByName(lines.join(near, "hash", "left_semi").select(*PLACE))


def drop_repeated_lines(docs: DataFrame, min_units: int = 8) -> DataFrame:
    """Remove every line that repeats an earlier line of the corpus, and keep the rest of each text.

    Lines come in the order of ``doc_id`` and then of the text. A line goes
    if an earlier one is equal to it or becomes equal by replacing, adding
    or leaving out one unit. Units are the words between single blanks in
    lines of at least ``min_units`` words. In other lines, such as short
    ones and those in scripts without blanks, units are characters. A line
    of fewer than ``min_units`` characters goes for an equal one only, as a
    character makes much of its meaning. Of each set of equal lines the
    earliest stays, unless it goes for a line one edit apart. Blank lines
    stay, as they set paragraphs apart.

    All columns and rows stay, and only ``text`` changes. A text whose lines
    all go becomes empty. Null texts and rows without a ``doc_id`` stay as
    they are. Rows that repeat a ``doc_id`` and a text count as one
    document, so they don't remove each other's lines.
    """
    gone = repeated_lines(docs, min_units).groupBy("doc_id", "text_key").agg(F.collect_list("line_no").alias("gone"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("key"))
    joined = rows.join(gone, (F.col("id") == F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left").select("row", "gone", F.split("row.text", "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
