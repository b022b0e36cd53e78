"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size is how often each of its documents is expected in the mix. The
whole part is given to every document. The rest is an inclusion probability p: documents are ranked by
random odds divided by the odds of p, and the first ones are taken until the source's target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored
from reelpulse.operators.models import numbered

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
MOST_COPIES = 2
SEED = 11
#: Ranks are summed in cells of this many per unit of log-odds, so the fullest holds 1/16384 of a source.
CELLS = 4096
#: So many documents more are taken where that brings a source nearer to its target, each the one that does so best.
FILLERS = 2
#: A source's values are joined to its documents under so many keys, since one source can be most of the corpus.
SALTS = 64


def word_count(text: Column) -> Column:
    """Words ending at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, place, source_size, target) from (source, source_size), where place counts sources from 0.

    Sources take the weights in turn, sorted by name with null last. Together they get `share` of all
    words in proportion to their weights, but none gets more than `most_copies` times its size; what it
    can't take goes to the others by weight.
    """
    names = numbered(sizes.where("source is not null"), "source", "place").withColumnRenamed("source", "name")
    placed = sizes.join(names, F.col("source") == F.col("name"), "left").withColumn("place", F.coalesce("place", F.lit(names.count())))
    weight = F.get(F.array(*[F.lit(float(weight)) for weight in weights]), F.col("place") % len(weights))
    placed = stored(placed.select("source", "place", "source_size", weight.alias("weight"), (F.col("source_size") * float(most_copies)).alias("most")))
    total = (placed.agg(F.sum("source_size")).first()[0] or 0) * share
    level, last = 0.0, -1.0
    # Words per unit of weight rise until no further source is full, which takes few steps.
    while level > last:
        full = F.col("weight") * level > F.col("most")
        taken, free = placed.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, (total - (taken or 0.0)) / free if free else level
    return placed.select("source", "place", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def beside_source(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Units with the columns of their source's row, a busy source being spread over many keys."""
    salted = sources.withColumnRenamed("source", "name").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return units.join(salted, F.col("source").eqNullSafe(F.col("name")) & (F.col("unit") % SALTS == F.col("salt"))).drop("name", "salt")


def log_odds(chance: Column) -> Column:
    return F.log(chance) - F.log(1 - chance)


def ranked_units(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Units with `whole` copies, their Pareto rank and whether the words their source still lacks reach to them."""
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(expected)).withColumn("lacking", F.col("target") - F.col("whole") * F.col("source_size"))
    random = (F.shiftrightunsigned(F.xxhash64("id", "size", F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    # Where nothing is lacking, any rank will do.
    chance = F.when(F.col("lacking") > 0, F.col("lacking") / F.col("source_size")).otherwise(0.5)
    ranked = beside_source(units, sources).withColumn("rank", log_odds(random) - log_odds(chance))
    ranked = stored(ranked.withColumn("cell", F.floor(F.col("rank") * CELLS)))

    def before(keys: list[str], order: list[str]) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("words").over(earlier), F.lit(0))

    cells = ranked.groupBy("place", "cell").agg(F.sum("words").alias("words")).select("place", "cell", before(["place"], ["cell"]).alias("earlier"))
    reached = F.col("earlier") + before(["place", "cell"], ["rank", "id", "size"]) + F.col("words")
    return ranked.join(cells, ["place", "cell"]).withColumn("drawn", (F.col("words") > 0) & (reached <= F.col("lacking"))).drop("cell", "earlier")


def draw(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """How often the mix takes each document: (id, source, size, rows, source_size, target, copies).

    Sizes are words; see source_targets for the targets. Copies within a source differ by one at most,
    and every run draws the same. Null sources are one source; texts that are null or have no words have
    size 0. Rows that agree in id, source and size are taken alike; here they are one row with their
    number in `rows`.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    units = rows.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
    units = stored(units.select("*", (F.col("size") * F.col("rows")).alias("words"), F.monotonically_increasing_id().alias("unit")))
    sources = source_targets(stored(units.groupBy("source").agg(F.sum("words").alias("source_size"))), weights, share, most_copies)
    ranked = stored(ranked_units(units, sources))
    for _ in range(FILLERS):
        used = F.coalesce(F.sum(F.when(F.col("drawn"), F.col("words"))), F.lit(0))
        gaps = ranked.groupBy("source").agg((F.first("lacking") - used).alias("gap"))
        fitting = beside_source(ranked.where("not drawn and words > 0"), gaps).where("words < 2 * gap")
        nearest = fitting.groupBy("source").agg(F.min(F.struct(F.abs(F.col("words") - F.col("gap")), "rank", "unit"))["unit"].alias("unit"))
        ranked = stored(ranked.join(nearest.select("unit", F.lit(True).alias("filler")), "unit", "left").withColumn("drawn", F.col("drawn") | F.col("filler").isNotNull()).drop("filler"))
    return ranked.select("id", "source", "size", "rows", "source_size", "target", (F.col("whole") + F.col("drawn").cast("int")).alias("copies"))


def mix(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **targets: object) -> DataFrame:
    """The mix itself: every document as often as it is drawn, with its own columns. See draw for the rest."""
    drawn = draw(documents, id_column, text_column, source_column, **targets).where("copies > 0").select(F.struct("id", "source", "size").alias("_unit"), F.sequence(F.lit(1), F.col("copies")).alias("_copies"))
    unit = F.struct(documents[id_column].alias("id"), documents[source_column].alias("source"), word_count(documents[text_column]).alias("size"))
    return documents.join(drawn, unit.eqNullSafe(F.col("_unit"))).withColumn("_copy", F.explode("_copies")).select(*documents.columns)
