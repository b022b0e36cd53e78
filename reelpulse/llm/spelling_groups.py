"""Spelling variants: words one edit apart, each led to its most common form.

One edit leaves one half of a word as it is, shifted by one place at most. So the longer word of a pair
contributes its two halves, and the other word the pieces that could equal such a half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shorter words have halves too short to tell them apart.
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least so many times as common as its variants.
FORM_RATIO = 2
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(documents: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of words that are long and common enough; A-Z are lower-cased, null texts have none."""
    lower = F.translate(F.col(text_column), CAPITALS, CAPITALS.lower())
    words = documents.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def piece_keys(word: Column, longer: Column, start: Column) -> Column:
    """Keys of the halves that a longer word of length `longer` would have if it were this one.

    `start` is where the second half begins in this word. An edit outside a half can't hit both the
    letter beside the half and the one at the far end, so each half is looked up with either.
    """
    half = F.floor(longer / 2).cast("int")
    first, second = F.substring(word, F.lit(1), half), F.substring(word, start + 1, longer)
    letter = lambda place: F.substring(word, place, F.lit(1))
    extended = [(1, first, letter(half + 1)), (2, first, letter(F.length(word))), (3, second, letter(start)), (4, second, letter(F.lit(1)))]
    return F.array(*[F.xxhash64(longer, F.lit(kind), piece, beside) for kind, piece, beside in extended])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words that differ by one inserted, deleted or replaced character.

    `words` has (word, n), each word once and none below four characters.
    """
    size = F.length("word")
    halves = words.select("word", "n", F.explode(piece_keys(F.col("word"), size, F.floor(size / 2).cast("int"))).alias("key"))
    # The other word is as long or one shorter; its second half then starts at the same place or one earlier.
    same = piece_keys(F.col("word"), size, F.floor(size / 2).cast("int"))
    shorter = piece_keys(F.col("word"), size + 1, F.floor((size + 1) / 2).cast("int") - 1)
    pieces = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(same, shorter)).alias("key"))
    pairs = halves.join(pieces, "key").where((F.length("word") > F.length("near")) | (F.col("word") < F.col("near")))
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends. Each step doubles how far a word has come."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("higher"))
        moved = stored(roots.join(above, "root", "left").select("word", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, form_ratio: float = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of `words` (word, n).

    A word's form is the most common of its near words (see near_words; ties: the first in code-point
    order) if it is at least `form_ratio` times as common, else null. The root is where following forms
    ends, at the word itself if it has none. form_n is null without a form, n_near the number of near words.
    """
    words = stored(words)
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    joined = words.join(found, "word", "left")
    led = -F.col("best.order") >= F.col("n") * form_ratio
    known = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.form")).alias("form"), F.when(led, -F.col("best.order")).alias("form_n")))
    roots = with_roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
