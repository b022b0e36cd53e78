"""Lines that repeat across a corpus, exactly or nearly, and their removal."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.edit_distance import similar_pairs
from reelpulse.llm.linking import link_buckets
from reelpulse.llm.storage import stored
from reelpulse.llm.token_hashes import MULTIPLIER, mixed, run_hashes
from reelpulse.llm.word_columns import broadcast_if_small, hamming

#: Lines with a fifth of their words replaced differ in 13 bits on average, unrelated lines in 32.
MAX_DISTANCE = 24
LEAST_SIMILARITY = 0.8
#: So many runs of a line, those with the lowest hashes, are looked up in other lines.
SKETCH = 8
#: Lines with fewer words are looked up by short runs of words; long ones hold too many that are common.
MANY_WORDS = 32
SHORT_RUN = 3
LONG_RUN = 5
#: Lines below this length are also looked up by runs of characters, since one typo changes much of them.
SHORT_LINE = 64
CHARACTER_RUN = 5
#: Below this length shorter runs are looked up too.
TINY_LINE = 20
TINY_RUN = 3
#: 256 bits each for the characters of a short line and for its pairs of neighbours.
MARKS = [f"{kind}_{number}" for kind in ("characters", "pairs") for number in range(4)]
HASH_SEED = 42
#: Bounds of memory: words whose hashes are kept, and characters of lines handled together.
KNOWN_WORDS = 1 << 17
CHARACTERS_AT_ONCE = 1 << 19


class WordHashes(dict):
    """One 64-bit hash per word; frequent words are hashed once."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), HASH_SEED)
        return self[word]


def different_per_line(line: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every line's different hashes in rising order; lines are numbered below 2^20."""
    # One sort of whole numbers is several times faster than a sort by two columns.
    order = np.argsort((line.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    line, hashes = line[order], hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    return line[new], hashes[new]


def lowest_runs(items: np.ndarray, line: np.ndarray, place: np.ndarray, sizes: np.ndarray, run: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The SKETCH lowest different hashes of runs of items in every chosen line; similar lines very likely share one of theirs."""
    runs = run_hashes(items, run)
    line = line[: len(runs)]
    inside = chosen[line] & (place[: len(runs)] + run <= sizes[line])
    line, runs = different_per_line(line[inside], runs[inside])
    low = np.arange(len(line)) - np.searchsorted(line, np.arange(len(sizes)))[line] < SKETCH
    return line[low], runs[low]


def words_of(lines: list[str], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, line after line, and every line's number of words; words end at spaces."""
    parts = pc.split_pattern(pa.array(lines, pa.string()), " ")
    words = parts.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))])
    coded = words.filter(is_word).dictionary_encode()
    hashes = np.fromiter(map(known.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()], np.diff(ends[parts.offsets.to_numpy()])


def majority_bits(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The SimHash of every line: each bit set that more than half of its hashes have set."""
    votes = np.empty((len(first), 64), np.int64)
    # Several bits are counted in one number, as far apart as the largest count needs.
    width = 16 if counts.max() < 1 << 16 else 32
    ones = np.uint64(sum(1 << low for low in range(0, 64, width)))
    for low in range(width):
        total = np.add.reduceat((hashes >> np.uint64(low)) & ones, first)
        votes[:, low::width] = total.view(f"<u{width // 8}").reshape(len(first), -1)
    return np.packbits(votes * 2 > counts[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def part_marks(line: np.ndarray, parts: np.ndarray, count: int) -> np.ndarray:
    """256 bits for every line, as four numbers, with one set for each first, second or later occurrence of a part.

    Whatever takes n parts out of a line takes at most n bits.
    """
    order = np.lexsort((parts, line))
    line, parts = line[order], parts[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (parts[1:] != parts[:-1])
    starts = np.flatnonzero(new)
    occurrence = np.arange(len(line)) - starts[np.cumsum(new) - 1]
    bits = np.zeros((count, 256), np.uint8)
    bits[line, mixed(parts * MULTIPLIER + occurrence.astype(np.uint64)) >> np.uint64(56)] = 1
    return np.packbits(bits, axis=1, bitorder="little").view(np.int64)


def short_signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, key) for runs of characters of short lines, and the marks of their characters and of pairs of neighbours."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(line) for line in lines])
    line = np.repeat(np.arange(len(lines)), sizes)
    place = np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[line]
    found = []
    for run, limit in ((CHARACTER_RUN, SHORT_LINE), (TINY_RUN, TINY_LINE)):
        found.append(lowest_runs(codes, line, place, sizes, run, sizes < limit))
        # A line shorter than a run is one itself.
        found += [lowest_runs(codes, line, place, sizes, size, sizes == size) for size in range(1, run)]
    owner, keys = (np.concatenate(parts) for parts in zip(*found, strict=True))
    inside = place[1:] > 0
    pairs = part_marks(line[1:][inside], (codes[:-1] * MULTIPLIER + codes[1:])[inside], len(lines))
    return owner, keys, np.concatenate([part_marks(line, codes, len(lines)), pairs], axis=1)


def signatures(lines: list[str], known: WordHashes) -> tuple[np.ndarray, np.ndarray, pa.ListArray, np.ndarray, np.ndarray]:
    """(line_key, fingerprint, keys) of lower-cased lines that have a word, the numbers of the short ones and their marks.

    line_key stands for the sequence of words. The fingerprint is the SimHash of the distinct words, so
    that a separator all over a line doesn't decide it.
    """
    hashes, sizes = words_of(lines, known)
    starts = np.cumsum(sizes) - sizes
    line = np.repeat(np.arange(len(lines)), sizes)
    place = np.arange(len(hashes)) - starts[line]
    powers = np.cumprod(np.full(sizes.max(), MULTIPLIER, np.uint64))
    line_keys = mixed(np.add.reduceat(hashes * powers[place], starts) + sizes.astype(np.uint64))

    owner, distinct = different_per_line(line, hashes)
    first = np.searchsorted(owner, np.arange(len(lines)))
    fingerprints = majority_bits(distinct, first, np.diff(np.append(first, len(owner))))

    # Lines of a middle length are looked up by both kinds of runs, as similar lines can lie on either side.
    found = [(np.flatnonzero(sizes < SHORT_RUN), line_keys[sizes < SHORT_RUN])]
    for run, chosen in ((2, (sizes > 1) & (sizes < SHORT_RUN + 2)), (SHORT_RUN, sizes < MANY_WORDS), (LONG_RUN, sizes >= MANY_WORDS * 3 // 4)):
        found.append(lowest_runs(hashes, line, place, sizes, run, chosen))
    short = np.flatnonzero(np.array([len(text) for text in lines]) < SHORT_LINE)
    marks = np.empty((0, len(MARKS)), np.int64)
    if len(short):
        owner, keys, marks = short_signatures([lines[number] for number in short])
        found.append((short[owner], keys))
    owner, keys = (np.concatenate(parts) for parts in zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(lines) + 1)).astype(np.int32)
    return line_keys.view(np.int64), fingerprints, pa.ListArray.from_arrays(ends, keys[order].view(np.int64)), short, marks


def allowed_edits(a: Column, b: Column, least_similarity: float) -> Column:
    """The largest edit distance at which two texts of these lengths are still similar."""
    return F.floor(F.greatest(a, b) * (1 - least_similarity) + 1e-9).cast("int")


def may_be_within(a: Column, b: Column, edits: Column) -> Column:
    """Whether the marks of two short lines allow so few edits: one takes a character and two pairs of neighbours at most."""

    def lacking(one: Column, other: Column, marks: list[str]) -> Column:
        return reduce(Column.__add__, [F.bit_count(one[mark].bitwiseAND(F.bitwise_not(other[mark]))) for mark in marks])

    characters, pairs = MARKS[:4], MARKS[4:]
    limits = [lacking(*ends, marks) <= most for marks, most in ((pairs, 2 * edits), (characters, edits)) for ends in ((a, b), (b, a))]
    return reduce(Column.__and__, limits)


def fingerprinted_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(line_key, fingerprint, length, keys, short, place) of every line that has a word.

    line_key stands for the normalised line; similar lines very likely share one of their keys; length
    is in characters; short has the lower-cased line and its marks if it is a short one; place holds the document's id, a tag that tells
    texts under one id apart, and the line's number.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.hash(text_column).alias("tag"), F.col(text_column).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            lines, places, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    if line.strip(" "):
                        lines.append(line.lower())
                        places.append((row, number))
                        size += len(line)
                    if size >= CHARACTERS_AT_ONCE:
                        yield signed(batch, lines, places, known)
                        lines, places, size = [], [], 0
            if lines:
                yield signed(batch, lines, places, known)

    def signed(batch: pa.RecordBatch, lines: list[str], places: list[tuple[int, int]], known: WordHashes) -> pa.RecordBatch:
        line_keys, fingerprints, keys, numbers, marks = signatures(lines, known)
        row, number = (pa.array(part, pa.int32()) for part in zip(*places, strict=True))
        is_long = np.ones(len(lines), bool)
        is_long[numbers] = False
        spots = pa.array(np.cumsum(~is_long) - 1, mask=is_long)
        texts = pa.array([lines[spot] for spot in numbers], pa.string())
        parts = [part.take(spots) for part in (texts, *(pa.array(np.ascontiguousarray(mark)) for mark in marks.T))]
        short = pa.StructArray.from_arrays(parts, ["line", *MARKS], mask=pa.array(is_long))
        lengths = pa.array([len(line) for line in lines], pa.int32())
        columns = [pa.array(line_keys), pa.array(fingerprints), lengths, keys, short, batch.column("id").take(row), batch.column("tag").take(row), number]
        return pa.RecordBatch.from_arrays(columns, names=["line_key", "fingerprint", "length", "keys", "short", "id", "tag", "line_no"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(sign, f"line_key bigint, fingerprint bigint, length int, keys array<bigint>, short struct<line string, {', '.join(f'{mark} bigint' for mark in MARKS)}>, id {kind}, tag int, line_no int")
    return found.select("line_key", "fingerprint", "length", "keys", "short", F.struct("id", "tag", "line_no").alias("place"))


def repeated_lines(documents: DataFrame, id_column: str, text_column: str, max_distance: int, least_similarity: float) -> DataFrame:
    """The places of all lines that aren't the first of their group."""
    lines = stored(fingerprinted_lines(documents, id_column, text_column))
    # Everything but the place follows from the words, or nearly so: lengths may differ by spaces.
    first = F.min(F.struct("place", "fingerprint", "length", "short")).alias("line")
    distinct = lines.groupBy("line_key").agg(first, F.count("*").alias("copies"))
    distinct = stored(distinct.select("line_key", "line.fingerprint", "line.length", "line.short", F.col("line.place").alias("first"), "copies"))
    marks = distinct.select(F.col("line_key").alias("node"), F.struct("fingerprint", "length", "short").alias("mark"))
    keys = lines.select(F.explode("keys").alias("key"), F.col("line_key").alias("node")).repartition("key").distinct()
    lines = lines.select("line_key", "place")

    def near(a: Column, b: Column) -> Column:
        allowed = allowed_edits(a["length"], b["length"], least_similarity)
        close = hamming(a["fingerprint"], b["fingerprint"]) <= max_distance
        short_a, short_b = a["short"], b["short"]
        edits = F.call_function("levenshtein", short_a["line"], short_b["line"], allowed)
        alike = may_be_within(short_a, short_b, allowed)
        both_short = short_a.isNotNull() & short_b.isNotNull()
        return (F.abs(a["length"] - b["length"]) <= allowed) & F.when(both_short, F.when(alike, edits >= 0).otherwise(False)).otherwise(close)

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs)
        nodes = pairs.select(F.col("a").alias("line_key")).union(pairs.select("b")).distinct()
        wanted = stored(distinct.join(nodes, "line_key").select("line_key", "first.*"))
        # The tag is computed below the step that expands the lines, so once a text and not once a line.
        texts = documents.select(F.col(id_column).alias("own_id"), F.hash(text_column).alias("own_tag"), F.split(text_column, "\n").alias("lines"))
        texts = texts.select("own_id", "own_tag", F.posexplode("lines").alias("own_no", "line"))
        # Every text is split once, however many of its lines are wanted.
        place = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_tag") == F.col("tag")) & (F.col("own_no") == F.col("line_no"))
        found = texts.join(broadcast_if_small(wanted), place).select("line_key", F.lower("line").alias("line")).dropDuplicates(["line_key"])
        for end in ("a", "b"):
            pairs = pairs.join(found.select(F.col("line_key").alias(end), F.col("line").alias(f"line_{end}")), end)
        return similar_pairs(pairs, least_similarity)

    groups = link_buckets(keys, near, marks, similar)
    placed = distinct.join(groups.withColumnRenamed("node", "line_key"), "line_key", "left").where("copies > 1 or group is not null")
    placed = stored(placed.select("line_key", "first", F.coalesce("group", "line_key").alias("group")))
    heads = placed.join(placed.groupBy("group").agg(F.min("first").alias("head")), "group").select("line_key", "head")
    return lines.join(heads, "line_key").where(~F.col("place").eqNullSafe(F.col("head"))).select("place.*")


def without_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_distance: int = MAX_DISTANCE,
    least_similarity: float = LEAST_SIMILARITY,
) -> DataFrame:
    """Documents that keep one line of each group of equal or similar lines.

    Lines are equal if their lower-cased words are. Different lines link if their edit distance is at
    most 1 - `least_similarity` of the longer one; groups follow links. Pairs to compare are those
    that share one of a few word runs (short lines: or character runs) and, unless both are short,
    whose SimHashes of distinct words differ in at most `max_distance` bits. Lines with edits in
    nearly all of their words can be missed. The line that stays is the one in
    the document with the smallest id, and there the first. Lines without words always stay.

    All rows stay, also those that lose all their lines. n_lines and n_removed are added (replacing
    columns of these names); a null text stays null and has no lines. Rows that repeat both an id and
    its text are treated alike.
    """
    places = repeated_lines(documents, id_column, text_column, max_distance, least_similarity)
    lists = stored(places.groupBy(F.col("id").alias("_id"), F.col("tag").alias("_tag")).agg(F.sort_array(F.collect_set("line_no")).alias("_gone")))
    own = documents.drop("n_lines", "n_removed")
    joined = own.join(broadcast_if_small(lists, 200_000), own[id_column].eqNullSafe(F.col("_id")) & (F.hash(own[text_column]) == F.col("_tag")), "left")
    lines = F.split(text_column, "\n")
    joined = joined.withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0))).withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
    # What stays are the stretches between the removed lines.
    ends = F.zip_with(F.concat(F.array(F.lit(-1)), "_gone"), F.concat("_gone", F.array("n_lines")), lambda low, high: F.slice(lines, low + 2, high - low - 1))
    text = F.when(F.col("n_removed") > 0, F.array_join(F.flatten(ends), "\n")).otherwise(F.col(text_column))
    return joined.withColumn(text_column, text).select(*own.columns, "n_lines", "n_removed")
