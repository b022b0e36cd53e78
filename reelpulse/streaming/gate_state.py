"""Stateful language gate for streams: one flag per (language, salt) group.

Posts of a busy language are spread over ``salts`` groups by their seq, and
every control pair is copied to all salts of its language, so each group
holds the same flag and no group receives a whole language.  Within a
micro-batch a group's rows are ordered (ts, controls first, seq, pos) and the
flag is carried forward with a vectorised forward fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CONTROL, POST = 0, 1

GATE_INPUT = ("language string, salt int, kind int, ts timestamp, seq long, pos int, "
              "enabled boolean, tags array<string>")
GATE_OUTPUT = "seq long, language string, tags array<string>"
GATE_STATE = "enabled boolean"


def _gate_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    frame = pd.concat(list(batches), ignore_index=True)
    frame = frame.sort_values(["ts", "kind", "seq", "pos"], kind="stable")
    is_control = frame["kind"] == CONTROL
    flags = frame["enabled"].where(is_control).astype("float64")
    carried = flags.ffill()
    if state.exists:
        carried = carried.fillna(1.0 if state.get[0] else 0.0)
    admitted = (~is_control) & carried.eq(1.0)
    if is_control.any():
        state.update((bool(flags[is_control].iloc[-1] == 1.0),))
    out = frame.loc[admitted, ["seq", "tags"]].copy()
    out.insert(1, "language", key[0])
    yield out[["seq", "language", "tags"]]


def gate_stream(posts: DataFrame, pairs: DataFrame, salts: int = 8) -> DataFrame:
    """Admitted posts (``seq, language, tags``) from a post stream and a pair stream."""
    p = posts.select("language", F.pmod(F.xxhash64("seq"), F.lit(salts)).cast("int").alias("salt"),
                     F.lit(POST).alias("kind"), "ts", "seq", F.lit(0).alias("pos"),
                     F.lit(None).cast("boolean").alias("enabled"), "tags")
    c = pairs.select("language", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
                     F.lit(CONTROL).alias("kind"), "ts", "seq", "pos", "enabled",
                     F.lit(None).cast("array<string>").alias("tags"))
    return (p.unionByName(c).groupBy("language", "salt")
            .applyInPandasWithState(_gate_group, GATE_OUTPUT, GATE_STATE, "append",
                                    GroupStateTimeout.NoTimeout))
