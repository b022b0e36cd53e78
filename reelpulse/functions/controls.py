"""Expressions over typed control lines such as ``en=true,de=false``.

A line is split on commas after its trailing commas are dropped; each piece is
split on ``=`` with trailing empty parts dropped and must keep at least two
parts (key, flag).  Further parts are ignored and nothing is trimmed or
case-folded, so `` en`` and ``EN`` are keys of their own.  A flag is true
exactly when it reads ``true`` in any case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(value: Column) -> Column:
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def piece_parts(piece: Column) -> Column:
    return F.split(F.regexp_replace(piece, r"=+\z", ""), "=", -1)


def line_is_valid(value: Column) -> Column:
    """True when every piece of the line has a key and a flag."""
    return F.forall(pieces(value), lambda p: F.size(piece_parts(p)) >= 2)


def flag_is_true(flag: Column) -> Column:
    return F.lower(flag) == "true"
