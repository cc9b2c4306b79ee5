"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Texts are read as lines; a long line counts as several. It is wrapped at places that the words
around them decide, so that both copies of a passage are wrapped alike wherever they begin in
their lines. Every window of three consecutive lines is hashed. Where a window occurs more than
once in the corpus, its first occurrence stays and the lines covered by later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcycle.workspace import run_folder

#: White space as ``\\s`` has it.
SPACE = " \t\n\x0b\f\r"
#: A line with the white space around it. Joined, the lines give the text, and the words their line.
LINE = r"\s*+(?:\S++[^\S\n]*+)++\s*+"
WORD = r"\s*+\S++\s*+"
#: Lines of more than 16 words are wrapped.
LONG_LINE = r"^\s*+(?:\S++\s++){16}\S"
#: A line is wrapped where two words have a smaller hash than the ``REACH`` pairs on either side, and
#: after every ``WRAP`` words from there. Of 50 shared words, all but about one passage in a thousand
#: then hold a whole window.
REACH, WRAP = 4, 12
WINDOW = 3


def wrapped_lines(text: str) -> Column:
    """The lines of the column ``text``, long ones wrapped; null for a null text."""
    least = " and ".join(f"pairs[i] < pairs[i {sign} {k}]" for k in range(1, REACH + 1) for sign in "-+")
    # A transform of a one-element array gives its element a name.
    wrapped = f"""
        transform(array(regexp_extract_all(line, r'{WORD}', 0)), words ->
        transform(array(transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))), pairs ->
        transform(array(concat(array(-1), filter(sequence({REACH}, size(words) - {REACH + 2}), i -> {least}),
                               array(size(words) - 1))), ends ->
        flatten(transform(slice(ends, 2, size(ends) - 1), (end, k) ->
            transform(sequence(ends[k] + 1, end, {WRAP}), start ->
                array_join(slice(words, start + 1, least({WRAP}, end + 1 - start)), ''))))
        )[0])[0])[0]"""
    return F.expr(f"flatten(transform(regexp_extract_all({text}, r'{LINE}', 0), "
                  f"line -> if(line rlike r'{LONG_LINE}', {wrapped}, array(line))))")


def dedup_lines(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with later copies of three-line windows cut out.

    Adds ``n_lines`` and ``n_removed`` (wrapped lines). The first occurrence is the one in the
    smallest ``doc_id``, then at the smallest position. White space around a line doesn't count,
    letter case does. Null, empty and blank texts and texts of fewer than three lines stay as
    they are. Rows equal in ``doc_id`` and text count as one document and are cut alike. A text
    made up of later copies alone becomes empty. Columns named ``n_lines`` or ``n_removed`` are
    replaced. The hashes of all lines are kept in the shared checkpoint folder.
    """
    kept = [c for c in documents.columns if c.lower() not in ("n_lines", "n_removed")]
    # The caller's columns travel as one, so that none can clash with those made here.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    rows = rows.select("row", F.col("row.doc_id").alias("doc"), F.xxhash64("row.text").alias("hash"))
    # Texts are split once; from here on, hashes stand for their lines and a short number for the text.
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "line-hashes")
    (rows.where("row.text is not null")
     .select(F.monotonically_increasing_id().alias("id"), "doc", "hash", F.transform(
         wrapped_lines("row.text"), lambda line: F.xxhash64(F.btrim(line, F.lit(SPACE)))).alias("lines"))
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    # Each line beside the next ones; the last lines of a text begin no window.
    following = F.arrays_zip(*[F.expr(f"slice(lines, {i + 1}, size(lines))").alias(f"line{i}") for i in range(WINDOW)])
    three = [f"window.line{i}" for i in range(WINDOW)]
    windows = (lines.select("id", F.posexplode(following).alias("at", "window"))
               .where(F.col(three[-1]).isNotNull())
               .select("id", "at", F.xxhash64(*three).alias("a"), F.hash(*three).alias("b")))
    # Places are moved only for windows whose first hash occurs again.
    again = windows.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
    (windows.join(again, "a").join(lines.select("id", "doc", "hash"), "id").drop("id")
     .write.parquet(f"{folder}/repeated"))
    found = spark.read.parquet(f"{folder}/repeated")
    place = F.struct("doc", "hash", "at")
    first = found.groupBy("a", "b").agg(F.min(place).alias("first"))
    later = found.join(first, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))

    # One row per text: how many lines it has, and where later windows start.
    sizes = lines.select("doc", "hash", F.size("lines").alias("n_lines"), F.lit(None).cast("int").alias("at"))
    cuts = (sizes.unionByName(later.select("doc", "hash", F.lit(None).cast("int").alias("n_lines"), "at"))
            .groupBy(F.col("doc").alias("cut_doc"), F.col("hash").alias("cut_hash"))
            .agg(F.max("n_lines").alias("n_lines"), F.collect_set("at").alias("starts")))
    cuts = cuts.withColumn("covered", F.expr(
        f"array_distinct(flatten(transform(starts, s -> sequence(s, s + {WINDOW - 1}))))")).drop("starts")
    cut = rows.join(cuts, F.col("doc").eqNullSafe(F.col("cut_doc")) & (F.col("hash") == F.col("cut_hash")), "left")
    left = F.transform(F.array(wrapped_lines("row.text")), lambda parts: F.array_join(F.transform(
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("covered"))),
        lambda i: parts[i]), ""))[0]
    return cut.select(
        *[F.when(F.size("covered") > 0, left).otherwise(F.col("row.text")).alias(c)
          if c.lower() == "text" else F.col(f"row.`{c}`") for c in kept],
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"))
