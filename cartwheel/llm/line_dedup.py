"""Removal of repeated and nearly repeated lines across all documents.

A line goes if an earlier line that stays, by document id and position, is at most one
word edit away (a word changed, added or left out).  Equal lines are found by hash.
Near ones are found through their deletion neighbourhood: each line stands for
itself and for every line that leaves out one of its words, and two lines within
one edit have such a variant in common.

Only lines that can have a near partner get variants.  One edit leaves the first or
the last half of a line as it was, so a line whose halves no other line shares has
none.  Lines are decided in turns: one without an earlier neighbour stays, and its
neighbours go.  Each turn reduces a group of equal variants to its earliest lines,
never to pairs, so lines that thousands of documents share cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage, release_shuffles
from cartwheel.sources.tables import table_path

#: An edit in a shorter line changes its sense, so those only repeat exactly.
MIN_WORDS_NEAR = 5


def _words(line: Column) -> Column:
    """Words parted by ASCII white space; most lines have only blanks, which split faster."""
    parts = F.when(line.rlike(r"[\x09-\x0D]"), F.split(line, r"[\x20\x09-\x0D]")).otherwise(F.split(line, " "))
    return F.filter(parts, lambda w: w != "")


def _half_keys(words: Column, size: Column) -> Column:
    """Hashes of the line's halves, cut as for its own length and as for one word less."""
    keys = []
    for cut in (size, size - 1):
        half = F.floor(cut / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), cut, F.slice(words, F.lit(1), half)),
                 F.xxhash64(F.lit("last"), cut, F.slice(words, size - half + 1, half))]
    return F.array(*keys)


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, pos, words) of every line."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.select("doc_id", "pos", _words(F.col("line")).alias("words"))


def _once(value: Column) -> Column:
    """The value as a generated column, which the optimizer doesn't compute again for each use."""
    return F.explode(F.array(value))


def _candidate_lines(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line_id, at, words) of the distinct lines that share a half with another one."""
    halves = distinct.where(F.col("halves").isNotNull()).select("line_id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"))
    shared = shared.where("a <> b").select("half")
    candidates = halves.join(shared, "half").select("line_id").distinct()
    places = distinct.join(candidates, "line_id").select("line_id", "at.doc_id", "at.pos")
    by_document = cut_lineage(places.groupBy("doc_id").agg(F.collect_list(F.struct("pos", "line_id")).alias("places")))
    # The shuffled hashes are done with before whole texts take their place on disk.
    release_shuffles(documents.sparkSession)
    texts = documents.select("doc_id", "text").join(by_document, "doc_id")
    lines = texts.select("doc_id", "places", _once(F.split("text", "\n")).alias("lines"))
    lines = lines.select("doc_id", "lines", F.explode("places").alias("place"))
    lines = lines.select("doc_id", "place", _once(F.element_at("lines", F.col("place.pos") + 1)).alias("line"))
    return cut_lineage(lines.select(F.col("place.line_id").alias("line_id"), F.struct("doc_id", "place.pos").alias("at"),
                                    _words(F.col("line")).alias("words")))


def _neighbourhoods(lines: DataFrame) -> DataFrame:
    """(group, shorter, longer, at): lines of a group are one edit apart if one is ``shorter``
    and the other ``longer``.

    Lines that leave out the word at the same place are both to each other.  Otherwise a
    variant of the longer line is the shorter line."""
    variants = _deletion_variants(lines)
    yes, no = F.lit(True), F.lit(False)
    kinds = F.array(F.struct(F.xxhash64("gap", "variant").alias("group"), yes.alias("shorter"), yes.alias("longer")),
                    F.struct(F.col("variant").alias("group"), no.alias("shorter"), yes.alias("longer")),
                    F.when(F.col("gap") == 0, F.struct(F.col("line").alias("group"), yes.alias("shorter"), no.alias("longer"))))
    members = variants.select("at", F.explode(kinds).alias("m")).where("m IS NOT NULL").select("m.*", "at")
    members = members.repartition("group")
    useful = members.groupBy("group").agg(F.min("at").alias("a"), F.max("at").alias("b"),
                                          (F.max("shorter") & F.max("longer")).alias("both"))
    return cut_lineage(members.join(useful.where("a <> b AND both").select("group"), "group"))


def _near_repeats(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """Ids of the distinct lines that have an earlier line one word edit away which stays."""
    lines = _candidate_lines(documents, distinct)
    release_shuffles(documents.sparkSession)
    members = _neighbourhoods(lines).withColumn("stays", F.lit(False))
    gone = None
    while not members.where("NOT stays").isEmpty():
        def earliest(*conditions: str) -> Column:
            return F.min(F.when(F.expr(" AND ".join(conditions)), F.col("at")))

        firsts = members.groupBy("group").agg(
            earliest("shorter").alias("first_shorter"), earliest("longer").alias("first_longer"),
            earliest("shorter", "stays").alias("kept_shorter"), earliest("longer", "stays").alias("kept_longer"))
        open_ = members.where("NOT stays").join(firsts, "group")
        earlier, kept = (F.least(F.when(F.col("longer"), F.col(f"{which}_shorter")), F.when(F.col("shorter"), F.col(f"{which}_longer")))
                         for which in ("first", "kept"))
        decided = open_.groupBy("at").agg((~F.max(F.coalesce(earlier < F.col("at"), F.lit(False)))).alias("first"),
                                          F.min(F.when(kept < F.col("at"), kept)).alias("kept_at"))
        decided = cut_lineage(decided.where("first OR kept_at IS NOT NULL"))
        found = decided.where("kept_at IS NOT NULL").select("at", "kept_at")
        gone = found if gone is None else gone.unionByName(found)
        members = members.join(decided, "at", "left").where("kept_at IS NULL")
        members = cut_lineage(members.withColumn("stays", F.col("stays") | F.coalesce("first", F.lit(False))).drop("first", "kept_at"))
    if gone is None:
        return lines.select("line_id").limit(0)
    kept = lines.select(F.col("at").alias("kept_at"), F.col("words").alias("kept_words"))
    pairs = gone.join(lines, "at").join(kept, "kept_at")
    return cut_lineage(pairs.where(_one_edit_apart("words", "kept_words")).select("line_id"))


def _deletion_variants(lines: DataFrame) -> DataFrame:
    """A row for each word of each line: ``variant`` is the hash of the line without it.

    Hashes of words at their places are combined by exclusive or.  Words after the
    gap move up by one, so the work stays linear however long a line is.
    """
    words = lines.repartition("line_id").select("line_id", "at", F.posexplode("words").alias("gap", "word"))
    words = words.withColumns({"here": F.xxhash64("word", "gap"), "moved": F.xxhash64("word", F.col("gap") - 1)})
    before = Window.partitionBy("line_id").orderBy("gap")
    line = Window.partitionBy("line_id")
    words = words.select("line_id", "at", "gap", "here", "moved",
                         F.bit_xor("here").over(before).alias("up_to_here"),
                         F.bit_xor("moved").over(before).alias("moved_to_here"),
                         F.bit_xor("moved").over(line).alias("all_moved"),
                         F.bit_xor("here").over(line).alias("line"))
    rest = F.col("up_to_here").bitwiseXOR(F.col("here")).bitwiseXOR(
        F.col("all_moved")).bitwiseXOR(F.col("moved_to_here"))
    return words.select("line_id", "at", "gap", "line", rest.alias("variant"))


def _one_edit_apart(words: str, other: str) -> Column:
    """Whether the word lists differ by at most one word changed, added or left out."""
    differing = F.zip_with(words, other, lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differing, True)
    longer = F.greatest(F.size(words), F.size(other))

    def after(side: str) -> Column:
        """What follows the first difference, in the longer list the word there left out."""
        start = first + F.when(F.size(side) == longer, 1).otherwise(0)
        return F.slice(F.col(side), start.cast("int"), longer)

    return (first == 0) | (F.abs(F.size(words) - F.size(other)) <= 1) & (after(words) == after(other))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, pos) of every line that repeats an earlier one, exactly or nearly.

    Lines are the newline-separated parts of ``text``, counted from 0; white space
    between words does not matter.  Lines without a word are never repeats, and those
    of fewer than ``MIN_WORDS_NEAR`` words only exact ones.  Null texts have no lines.
    ``doc_id`` must be unique.
    """
    size = F.size("words")
    lines = _lines(documents).where(size > 0)
    lines = cut_lineage(lines.select(
        F.xxhash64("words").alias("line_id"), F.struct("doc_id", "pos").alias("at"),
        F.when(size >= MIN_WORDS_NEAR, _half_keys(F.col("words"), size)).alias("halves")))
    distinct = cut_lineage(lines.groupBy("line_id").agg(
        F.min("at").alias("at"), F.count("*").alias("n"), F.any_value("halves").alias("halves")))
    release_shuffles(documents.sparkSession)
    near = _near_repeats(documents, distinct).select("line_id", F.lit(True).alias("near"))
    firsts = distinct.join(near, "line_id", "left").where("n > 1 OR near").select(
        "line_id", F.when(~F.coalesce("near", F.lit(False)), F.col("at")).alias("kept_at"))
    repeats = lines.select("line_id", "at").join(firsts, "line_id")
    return repeats.where(~F.col("at").eqNullSafe(F.col("kept_at"))).select("at.*")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, repeated lines taken out of ``text``.

    ``n_chars``, where there is such a column, follows the new text.  A document
    whose every line repeats earlier ones stays, with an empty text; a null text
    stays null.
    """
    gone = cut_lineage(repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("pos").alias("gone")))
    release_shuffles(documents.sparkSession)
    pairs = documents.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    pairs = pairs.select("row", "gone", _once(F.when(F.col("gone").isNotNull(), F.split("row.text", "\n"))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    shorter = F.array_join(F.transform(kept, lambda i: F.element_at("lines", i + 1)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(shorter)
    pairs = pairs.select("row", text.alias("text"))
    replaced = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return pairs.select(*[replaced.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with repeated and nearly repeated lines removed, the earliest kept."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return without_repeated_lines(documents)
