"""Quality rules for text, built from column expressions only.

Base rules count words, symbols, repeated lines and repeated word sequences.
Texts that pass them are compared with their language: the shares of character
classes and of the language's most common words, each against the shares over
all texts of that language, by Jensen-Shannon distance. Broken markup, shouted
text, tables and word lists lie far from running prose in both; a text with a
few long numbers, or a short one that happens to lack common words, only in
one, and is kept. The common words are counted over all texts, so any language
has them. Texts below a minimum length are not compared at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import stored
from refinery.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Jensen-Shannon distances (base 2); a text beyond both is unlike its language.
MAX_CLASS_DISTANCE = 0.16
MAX_WORD_DISTANCE = 0.17
MEDIAN_ACCURACY = 2000
COMMON_PER_LANGUAGE = 10
# One text in so many names the words that are likely to be common; all texts are counted.
LIKELY_TEXT_STEP = 64
LIKELY_PER_LANGUAGE = 50
OTHER_WORD_GROUPS = 8192
# Below this share of all words, a list of common words tells nothing: its texts are no single language.
LEAST_COMMON_SHARE = 0.05

# Characters outside each class; what no class holds counts as other characters.
CHARACTER_CLASSES = (r"\P{Ll}+", r"\P{Lu}+", r"\P{N}+", NOT_SPACE, r"[^.,;:'\"!?()-]+")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = (*COUNTS, "class_distance", "word_distance", "base_failed", "kept")


def character_counts(text: Column) -> Column:
    """Characters of each class."""
    return F.array(*(F.length(F.regexp_replace(text, outside, "")) for outside in CHARACTER_CLASSES))


def held_words(texts: DataFrame) -> DataFrame:
    """Each ``word`` of each text once, with the text's ``language``."""
    return texts.select("language", F.explode(F.array_distinct(F.split("text", SPACE))).alias("word")).where("word <> ''")


def most_held(counts: DataFrame, places: int) -> DataFrame:
    """The first ``places`` words of each language by ``count``, ties by the word itself, with their ``place``."""
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word"))
    # Spark keeps only the first places of each partition before it brings a language's words together.
    return counts.withColumn("place", place).where(F.col("place") <= places)


def common_words(texts: DataFrame) -> DataFrame:
    """The most common ``words`` of each ``language``: those that most of its texts hold, ties by the word itself.

    Counting texts instead of occurrences keeps out what a few broken texts repeat.
    Most words are rare, so only likely ones, taken from some of the texts, are
    counted one by one; the others are counted in groups. A word is held by no
    more texts than its group counts. Where a group reaches the last common
    word, as in languages with few texts, all words of the language are counted.
    """
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(LIKELY_TEXT_STEP)) == 0)
    likely = most_held(held_words(some).groupBy("language", "word").count(), LIKELY_PER_LANGUAGE)
    likely = stored(likely.select("language", "word", F.lit(True).alias("likely")), "likely_words")
    group = F.when(F.col("likely").isNull(), F.pmod(F.xxhash64("word"), F.lit(OTHER_WORD_GROUPS)))
    counts = stored(
        held_words(texts).join(likely, ["language", "word"], "left")
        .groupBy("language", F.when(F.col("likely"), F.col("word")).alias("word"), group.alias("group")).count(),
        "word_counts",
    )
    first = most_held(counts.where("word IS NOT NULL").drop("group"), COMMON_PER_LANGUAGE)
    last = first.where(F.col("place") == COMMON_PER_LANGUAGE).select("language", F.col("count").alias("last"))
    others = counts.where("group IS NOT NULL").groupBy("language").agg(F.max("count").alias("most"))
    unsettled = stored(others.join(last, "language", "left").where("last IS NULL OR most >= last").select("language"),
                       "unsettled_languages")
    counted = held_words(texts.join(unsettled, "language", "left_semi")).groupBy("language", "word").count()
    found = first.join(unsettled, "language", "left_anti").unionByName(most_held(counted, COMMON_PER_LANGUAGE))
    return found.groupBy("language").agg(F.sort_array(F.collect_list("word")).alias("common"))


def place_bits(words: Column) -> Column:
    """Bits that hold any place in ``words``."""
    return F.length(F.bin(F.size(words)))


def word_windows(words: Column, bits: Column) -> Column:
    """Every window of three words as one number, sorted: its hash, and in the last ``bits`` its place.

    Spark sorts plain numbers many times faster than pairs. The place takes 10
    bits from the hash in a text of 1,000 words and 20 in one of a million.
    """
    last = F.greatest(F.size(words) - 3, F.lit(0))
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    return F.sort_array(F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long")),
    ))


def repeated_words(windows: Column, bits: Column) -> Column:
    """Words that lie in a window which the text holds more than once, from the sorted ``windows``."""
    hashed = lambda window: F.call_function("shiftright", window, bits)
    same = lambda window, i: F.coalesce(hashed(window) == hashed(F.get(windows, i)), F.lit(False))
    repeated = F.filter(windows, lambda window, i: same(window, i - 1) | same(window, i + 1))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
    places = F.sort_array(F.transform(repeated, lambda window: window.bitwiseAND(size - 1).cast("int")))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, lambda a, place: F.struct(
        (a["words"] + F.least(F.lit(3), place - a["last"])).alias("words"), place.alias("last")
    ))["words"]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, value: a + value)


def shares(counts: Column, size: Column) -> Column:
    """``counts`` as shares of ``size``, and the share that is left."""
    parts = F.transform(counts, lambda n: F.coalesce(F.try_divide(n.cast("double"), size), F.lit(0.0)))
    return F.concat(parts, F.array(F.greatest(1 - total(parts), F.lit(0.0))))


def distance(shares_a: Column, shares_b: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, from 0 to 1."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(shares_a, shares_b, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))


def measured(texts: DataFrame, common: DataFrame) -> DataFrame:
    """``texts`` with the base rules' counts instead of the text, and its histograms ``classes`` and ``words`` as shares."""
    # Each step is a column of its own, so that later steps read its value instead of computing it again.
    listed = F.coalesce("common", F.array().cast("array<string>"))
    rows = (
        texts.join(common, "language", "left")
        .withColumn("_words", F.array_remove(F.split("text", SPACE), ""))
        .withColumn("_bits", place_bits(F.col("_words")))
        .withColumns({
            "_classes": character_counts(F.col("text")), "_length": F.length("text"),
            "_common": F.transform(listed, lambda word: F.size("_words") - F.size(F.array_remove("_words", word))),
            "_windows": word_windows(F.col("_words"), F.col("_bits")),
            "_lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)),
        })
    )
    spaces = F.get("_classes", F.lit(CHARACTER_CLASSES.index(NOT_SPACE)))
    return rows.select(
        "doc", "language",
        F.size("_words").cast("long").alias("n_words"),
        (F.col("_length") - spaces).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_windows"), F.col("_bits")).cast("long").alias("n_repeat_words"),
        shares(F.col("_classes"), F.col("_length")).alias("classes"),
        shares(F.col("_common"), F.size("_words")).alias("words"),
    )


def usual_histograms(rows: DataFrame) -> DataFrame:
    """The usual histograms of each language: the median share of every bin over all its texts with words.

    Medians keep their value when a minority of the texts is broken.
    """
    median = lambda name, size: F.array_compact(F.array(
        *(F.percentile_approx(F.get(name, F.lit(i)), 0.5, MEDIAN_ACCURACY) for i in range(size))
    ))
    usual = rows.where("n_words > 0").groupBy("language").agg(
        median("classes", len(CHARACTER_CLASSES) + 1).alias("usual_classes"),
        median("words", COMMON_PER_LANGUAGE + 1).alias("usual_words"),
    )
    # The medians of a histogram's bins need not add up to one; where all are zero, nothing is usual.
    scaled = lambda name: F.transform(name, lambda share: F.try_divide(share, total(F.col(name))))
    return usual.withColumns({name: scaled(name) for name in ("usual_classes", "usual_words")})


def judged(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with the measures, ``base_failed`` and ``kept``.

    Columns of ``docs`` that are named like these are replaced. A missing text
    counts as empty and fails the minimum length. Texts without a language are
    compared with each other by character classes alone, as are those whose
    language has hardly any common words; ``word_distance`` is then missing. Repeated rows get equal verdicts, and an empty
    table gives no rows. A text is handled whole, in the memory of one task.
    ``docs`` is read for the common words, two or three times, and once for the measures.
    """
    kept = [name for name in columns or docs.columns if name not in MEASURES]
    texts = docs.select(
        F.struct(*kept).alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language"),
    )
    # Stored, their measured size decides whether Spark broadcasts them; both have one row per language.
    common = stored(common_words(texts), "common_words")
    rows = stored(measured(texts, common), "text_measures")
    usual = stored(usual_histograms(rows), "language_references")
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    far_words = F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(True))
    unlike = (F.col("class_distance") > MAX_CLASS_DISTANCE) & far_words
    common_share = 1 - F.element_at("usual_words", -1)
    return rows.join(usual, "language", "left").select(
        "doc.*", *COUNTS,
        distance(F.col("classes"), F.col("usual_classes")).alias("class_distance"),
        F.when((F.col("language") != "") & (common_share >= LEAST_COMMON_SHARE),
               distance(F.col("words"), F.col("usual_words"))).alias("word_distance"),
        (short | repetitive).alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False)))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the base rules' counts and whether they are kept."""
    return judged(read_table(spark, base_dir, "documents"), "doc_id").select(
        "doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance"
    )
