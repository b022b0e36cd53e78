"""Column expressions on texts as arrays of words."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII that is no letter or digit.
SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def plain_words(text: Column) -> Column:
    """Words of letters, digits and all non-ASCII characters, A-Z lower-cased; null gives none."""
    even = F.translate(text, SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(even, " "), ""), F.array().cast("array<string>"))


def hamming(a: Column, b: Column) -> Column:
    """The number of bits in which two BIGINT values differ."""
    return F.bit_count(a.bitwiseXOR(b))


def simhash(hashes: Column) -> Column:
    """The SimHash of an array of BIGINT hashes: each bit set that more than half of them have set.

    Several bits are counted in one BIGINT; longer arrays need wider counts, so fewer fit in.
    """
    size = F.size(hashes)

    def counted(width: int) -> Column:
        ones, top = sum(1 << low for low in range(0, 64, width)), width - 2
        # Counts start where one more than half of the hashes carries them to bit `top`; the sign stays free.
        start = ((1 << top) - 1 - F.floor(size / 2)) * F.lit(ones)

        def bits(low: int) -> Column:
            total = F.aggregate(hashes, start, lambda total, x: total + F.shiftrightunsigned(x, low).bitwiseAND(F.lit(ones)))
            return F.shiftleft(F.shiftrightunsigned(total, top).bitwiseAND(F.lit(ones)), low)

        return reduce(Column.bitwiseOR, map(bits, range(width)))

    return F.when(size < 1 << 6, counted(8)).when(size < 1 << 14, counted(16)).otherwise(counted(32))


def broadcast_if_small(rows: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most `most_rows` rows, else leave it be."""
    return F.broadcast(rows) if rows.count() <= most_rows else rows
