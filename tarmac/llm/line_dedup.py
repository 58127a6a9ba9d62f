"""Near-duplicate lines by a segment-partition edit join, in DataFrame expressions alone.

Two lines are near-equal if few edits turn one into the other: ``EDITS``, or
one for every ``CHARS_PER_EDIT`` characters of the shorter line if that is more.
Cut the shorter line into one segment more than there are edits, and at least
one of them is untouched in the other, moved by no more places than there are
edits. So each line is found by its segments and looks for its own substrings
that could be a segment of a line as long as itself or a little shorter. Lines
that meet are compared by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.storage import stored

EDITS = 2
CHARS_PER_EDIT = 20
# Two edits change shorter lines too much to call them the same; those are compared exactly.
MIN_CHARS = 20


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a line; the last segments take what is left over."""
    base, longer = F.floor(length / (edits + 1)), length % (edits + 1)
    before = F.greatest(F.lit(0), longer - (edits + 1 - number))
    return base * number + before, base + (number >= edits + 1 - longer).cast("int")


def found_by(line: Column, edits: int = EDITS) -> Column:
    """Hashes of a line's segments, with the line's length and the segment's number."""
    length = F.char_length(line)
    keys = []
    for number in range(edits + 1):
        start, size = _segment(length, number, edits)
        keys.append(F.xxhash64(length, F.lit(number), F.substring(line, start.cast("int") + 1, size.cast("int"))))
    return F.array(keys)


def looks_for(line: Column, edits: int = EDITS) -> Column:
    """Hashes of the substrings that may be a segment of a line up to ``edits`` characters shorter.

    A segment moves by no more places than there are edits before it, nor,
    counted from the end, than there are after it.
    """
    keys = []
    for shorter in range(edits + 1):
        length = F.char_length(line) - shorter
        for number in range(edits + 1):
            start, size = _segment(length, number, edits)
            after = edits - number
            for moved in range(max(-number, shorter - after), min(number, shorter + after) + 1):
                keys.append(F.xxhash64(length, F.lit(number), F.substring(line, (start + moved).cast("int") + 1, size.cast("int"))))
    return F.array(keys)


def allowed_edits(length: Column, edits: int = EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> Column:
    """The edits by which a line may differ from a shorter one of this length."""
    return F.greatest(F.lit(edits), F.floor(length / chars_per_edit).cast("int"))


def _met_by_few_edits(distinct: DataFrame, edits: int, below: int) -> DataFrame:
    """Pairs of lines that share a segment, the shorter one having less than ``below`` characters."""
    found = distinct.where(F.col("length") < below).select("id", F.explode(found_by(F.col("line"), edits)).alias("key"))
    sought = distinct.where(F.col("length") < below + edits).select(
        F.col("id").alias("other"), F.explode(looks_for(F.col("line"), edits)).alias("key"))
    return found.join(sought.hint("merge"), "key").where("id != other").select("id", "other")


def _met_by_share(distinct: DataFrame, edits: int, chars_per_edit: int, start: int) -> DataFrame:
    """Pairs of lines that share a segment, both having ``start`` characters or more.

    All segments have one size, which fits into a line of any length once more
    than it may have edits. So a line looks for each of its substrings just once.
    """
    size = start // (start // chars_per_edit + 1)
    lines = distinct.where(F.col("length") >= start).select("id", "length", F.encode("line", "UTF-32").alias("chars"))

    def key(at: str) -> Column:
        return F.xxhash64(F.substring("chars", F.col(at) * 4 + 1, F.lit(4 * size)))

    found = (lines.withColumn("edits", allowed_edits(F.col("length"), edits, chars_per_edit))
             .select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("number"))
             .withColumn("at", F.col("number") * F.floor(F.col("length") / (F.col("edits") + 1)).cast("int"))
             .select("id", "length", "edits", "number", "at", key("at").alias("key")))
    # Counting the places by the encoded text has Spark encode it once, not again for each place.
    places = F.sequence(F.lit(0), (F.length("chars") / 4).cast("int") - size)
    sought = (lines.select("*", F.explode(places).alias("place"))
              .select(F.col("id").alias("other"), F.col("length").alias("other_length"), "place", key("place").alias("key")))
    moved, longer = F.col("place") - F.col("at"), F.col("other_length") - F.col("length")
    # Some untouched segment has no more edits before it than segments, and after it no more than are left.
    near = (longer >= 0) & (F.abs(moved) <= F.col("number")) & (F.abs(moved - longer) <= F.col("edits") - F.col("number"))
    # Spark guesses the exploded lines' size from the lines and would broadcast them.
    return found.join(sought.hint("merge"), "key").where(near & (F.col("id") != F.col("other"))).select("id", "other")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with a word, their place in the text and a digest that stands for their content."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("digest", F.unhex(F.md5(F.col("line").cast("binary"))))


def duplicate_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS, chars_per_edit: int = CHARS_PER_EDIT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every line with a word, and the one line of each class to keep.

    Equal lines are in one class, and so are lines of ``min_chars`` or more
    characters that links of few edits join: at most ``edits``, or one for every
    ``chars_per_edit`` characters of the shorter line if that is more. Returns the
    document's id, ``line_no`` (from 0), ``first_doc`` and ``first_line``, the
    class's smallest id and place, ``copies``, the lines in the class, ``links``,
    how many different lines the line is linked to, and ``kept``. Null
    texts have no lines. Null ids come first; of repeated rows each is
    returned, and the copies count them all.
    """
    lines = _lines(docs, id_col, text_col)
    distinct = stored(
        lines.groupBy("digest").agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count("*").alias("n"), F.first("line").alias("line"))
        .withColumn("length", F.char_length("line")).withColumn("id", F.monotonically_increasing_id()), "distinct-lines")

    long, start = distinct.where(F.col("length") >= min_chars), (edits + 1) * chars_per_edit
    met = _met_by_few_edits(long, edits, start).union(_met_by_share(long, edits, chars_per_edit, start))
    pairs = stored(met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), "line-pairs")

    def text(side: str) -> DataFrame:
        return long.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}"), F.col("length").alias(f"length_{side}"))

    most = allowed_edits(F.least("length_a", "length_b"), edits, chars_per_edit)
    links = stored(pairs.join(text("a"), "a").join(text("b"), "b")
                   .where(F.call_function("levenshtein", F.col("line_a"), F.col("line_b"), most) >= 0).select("a", "b"), "line-links")

    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    classes = (distinct.select("id", "digest", "first", "n").join(components(links), F.col("id") == F.col("node"), "left")
               .join(degree, "id", "left")
               .select("digest", "first", "n", F.coalesce("component", "id").alias("class"), F.coalesce("links", F.lit(0)).alias("links")))
    classes = stored(classes, "line-classes")
    firsts = classes.groupBy("class").agg(F.min("first").alias("first"), F.sum("n").alias("copies"))
    named = stored(classes.select("digest", "class", "links").join(firsts, "class"), "named-lines")
    places = stored(lines.select("doc", "line_no", "digest"), "line-places")
    return places.join(named, "digest").select(
        F.col("doc").alias(id_col), "line_no", F.col("first.doc").alias("first_doc"), F.col("first.line_no").alias("first_line"),
        "copies", "links", (F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("line_no") == F.col("first.line_no"))).alias("kept"))
