"""Small units: bucket sizing, copies inside the gate, scan spreading."""

from reelpulse.operators import gate
from reelpulse.operators import posts as ps
from reelpulse.sources.tables import spread_narrow_scan
from tests.helpers import data_folder


def test_bucket_width_follows_density():
    assert gate.bucket_seconds_for(4_000, 14_400) == 3600
    assert gate.bucket_seconds_for(10**11, 14_400) == 1
    assert gate.bucket_seconds_for(14_400_000, 14_400) == 1000
    assert gate.bucket_seconds_for(0, 100) == 3600


def test_gate_drops_copies_it_is_given(spark):
    folder = data_folder("odd")
    messages = spark.read.parquet(f"{folder}/post_messages.parquet")
    pairs = gate.parse_control_lines(spark.read.parquet(f"{folder}/control_lines.parquet"))
    raw = gate.gated_hashtags(ps.parse_posts(messages), pairs, bucket_seconds=120, may_repeat=True)
    clean = gate.gated_hashtags(ps.extract_posts(messages), pairs, bucket_seconds=120)
    got, want = sorted(map(tuple, raw.collect())), sorted(map(tuple, clean.collect()))
    assert got == want and len(got) == len(set(got))


def test_spreading_leaves_wide_scans_alone(spark):
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_narrow_scan(wide) is wide
    narrow = spark.range(100).coalesce(1)
    assert spread_narrow_scan(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
