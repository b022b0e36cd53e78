"""Feed jobs on small hand-made inputs with irregular rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from reelpulse.config import allow_repeated_json_keys
from reelpulse.functions.messages import malformed_reason, with_parsed
from reelpulse.operators import feed_windows as fw
from reelpulse.operators import gate
from reelpulse.operators import posts as ps
from reelpulse.plans import feed as feed_plans
from tests.helpers import data_folder

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def messages(spark, rows):
    return spark.createDataFrame([(i, at(s), v) for i, (s, v) in enumerate(rows)], "seq long, ts timestamp, value string")


# Made-up feed messages: ordinary posts, a deletion notice and irregular JSON.
FEED = [
    (1, '{"lang":"en","text":"one","entities":{"hashtags":[{"text":"b"},{"text":"b"}]}}'),
    (2, '{"lang":"de","text":"zwei","entities":{"hashtags":[{"text":"a"},{"text":"B"}]}}'),
    (3, '{"delete":{"id":7}}'),
    (29, '{"lang":"EN","text":"upper","entities":{"hashtags":[{"text":"a"}]}}'),
    (30, '{"lang":"en","text":"edge","entities":{"hashtags":[{"text":"c"}]}}'),
    (61, '{"lang":"en","entities":{"hashtags":[]}}'),
]
IRREGULAR = [
    (70, '{bad'), (71, ''), (72, '  '), (73, '[1]'), (74, 'null'), (75, '42'), (76, '"s"'),
    (77, '{"entities":{}}'), (78, '{"entities":{"hashtags":[{}]}}'), (79, '{"lang":null,"text":12}'),
    (80, '{"lang":"en","text":{"a":1},"entities":{"hashtags":[{"text":5},7,{"text":"ok"},{"text":null}]}}'),
    (81, '{"lang":"en","entities":"str"}'), (82, '{"lang":"en","text":"cut'),
    (83, '{"lang":["en"],"text":["a"]}'), (84, '{"lang":{"en":1},"text":"{not json}"}'), (85, '{"lang":true,"text":"[]"}'),
]


def test_extracted_posts_follow_message_rules(spark):
    got = {r.seq: (r.language, r.text, r.tags) for r in ps.extract_posts(messages(spark, FEED + IRREGULAR)).collect()}
    assert got[0] == ("en", "one", ["b", "b"])
    assert got[2] == ("", "", [])
    assert got[5] == ("en", "", [])
    assert got[13] == ("", "", []) and got[14] == ("", "", [])
    assert got[15] == ("", "12", [])
    assert got[16] == ("en", "", ["ok"])
    assert got[17] == ("en", "", [])
    assert got[19] == ("", "", []) and got[20] == ("", "{not json}", []) and got[21] == ("true", "[]", [])
    assert not {6, 7, 8, 9, 10, 11, 12, 18} & got.keys()


def test_quarantine_reasons(spark):
    got = {r.seq: r.reason for r in ps.quarantine_post_messages(messages(spark, FEED + IRREGULAR)).collect()}
    assert got == {6: "invalid_json", 7: "blank", 8: "blank", 9: "not_object", 10: "not_object",
                   11: "not_object", 12: "not_object", 18: "invalid_json"}


def test_repeated_seq_counts_once(spark):
    rows = [(0, at(1), FEED[0][1]), (0, at(1), FEED[0][1]), (1, at(2), FEED[1][1])]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, value string")
    assert ps.extract_posts(df).count() == 2
    assert [tuple(r)[1:] for r in ps.redelivered_post_messages(df).collect()] == [(at(1), 2)]


def test_language_filter_is_exact(spark):
    posts = ps.extract_posts(messages(spark, FEED))
    got = sorted(r.text for r in ps.filter_by_language(posts, "en").collect())
    assert got == ["", "edge", "one"]


def test_window_counts_and_top_tag_ties(spark):
    posts = ps.extract_posts(messages(spark, FEED))
    counts = {(r.language, int(r.window_end.timestamp() - T0.timestamp())): r.post_count
              for r in fw.posts_per_language_window(posts).collect()}
    assert counts == {("en", 30): 1, ("de", 30): 1, ("", 30): 1, ("EN", 30): 1, ("en", 60): 1, ("en", 90): 1}
    top = {int(r.window_end.timestamp() - T0.timestamp()): (r.tag, r.tag_count)
           for r in fw.top_hashtag_per_window(posts).collect()}
    # 'a' and 'b' both occur twice in the first window; the smaller tag wins.
    assert top == {30: ("a", 2), 60: ("c", 1)}


def control_lines(spark, rows):
    return spark.createDataFrame([(100 + i, at(s), v) for i, (s, v) in enumerate(rows)],
                                 "seq long, ts timestamp, value string")


def test_control_lines_parse_and_reject(spark):
    # Made-up control lines, several malformed on purpose.
    lines = control_lines(spark, [(1, "en=TRUE,de=yes"), (2, "EN=true,EN=false,"), (3, " en=true"),
                                  (4, "en"), (5, "en="), (6, ""), (7, "en=true,,de=true"), (8, "="),
                                  (9, "=true"), (10, "en==true=x")])
    pairs = {(r.seq, r.pos): (r.language, r.enabled) for r in gate.parse_control_lines(lines).collect()}
    assert pairs == {(100, 0): ("en", True), (100, 1): ("de", False), (101, 0): ("EN", True),
                     (101, 1): ("EN", False), (102, 0): (" en", True), (108, 0): ("", True),
                     (109, 0): ("en", False)}
    bad = sorted(r.seq for r in gate.quarantine_control_lines(lines).collect())
    assert bad == [103, 104, 105, 106, 107]


def test_gate_applies_controls_in_arrival_order(spark):
    # Made-up control lines with odd flags and keys.
    posts = ps.extract_posts(messages(spark, FEED))
    lines = control_lines(spark, [(1, "en=TRUE,de=yes"), (10, "EN=true,EN=false"), (20, "de=true, en=false")])
    pairs = gate.parse_control_lines(lines)
    got = sorted((r.language, r.tag) for r in gate.gated_hashtags(posts, pairs).collect())
    assert got == [("en", "b"), ("en", "b"), ("en", "c")]
    blocked = {r.language: (r.admitted_posts, r.blocked_posts)
               for r in gate.blocked_posts_per_language(posts, pairs).collect()}
    assert blocked == {"en": (3, 0), "de": (0, 1), "": (0, 1), "EN": (0, 1)}


def test_gate_state_carries_over_empty_buckets(spark):
    posts = ps.extract_posts(messages(spark, [(5, FEED[0][1]), (4000, FEED[0][1]), (9000, FEED[4][1])]))
    lines = control_lines(spark, [(1, "en=true"), (8000, "en=false"), (8999, "en=true")])
    got = sorted(r.seq for r in gate.gated_posts(posts, gate.parse_control_lines(lines), bucket_seconds=60).collect())
    assert got == [0, 1, 2]


def test_gate_state_and_intervals(spark):
    lines = control_lines(spark, [(1, "en=true,de=true"), (1, "en=false"), (5, "de=false,de=true")])
    pairs = gate.parse_control_lines(lines)
    state = {r.language: (r.enabled, r.set_seq) for r in gate.language_gate_state(pairs).collect()}
    assert state == {"en": (False, 101), "de": (True, 102)}
    spans = sorted((r.language, r.seq, r.valid_from, r.valid_to, r.enabled)
                   for r in gate.language_enabled_intervals(pairs).collect())
    assert spans == [("de", 100, at(1), at(5), True), ("de", 102, at(5), None, True),
                     ("en", 100, at(1), at(1), True), ("en", 101, at(1), None, False)]


def test_one_pass_classification_splits_posts_and_quarantine(spark, tmp_path):
    from reelpulse.plans import feed as plans
    df = messages(spark, FEED + IRREGULAR + [FEED[0]])
    out = str(tmp_path / "classified")
    posts = plans.write_classified(spark, ps.classify_messages(df), out)
    bad = plans.read_classified(spark, out, "quarantine")
    assert sorted(tuple(r) for r in posts.collect()) == sorted(tuple(r) for r in ps.extract_posts(df).collect())
    assert sorted(tuple(r) for r in bad.collect()) == sorted(tuple(r) for r in ps.quarantine_post_messages(df).collect())


def test_only_one_complete_json_object_is_a_post(spark):
    # Made-up messages with the reason each is refused for; None marks a post.
    allow_repeated_json_keys(spark)
    cases = {
        '{"lang":"en"}': None, "{}": None, '{"text":"a","text":"b"}': None, "{'lang':'en'}": "invalid_json",
        '{"lang":"en"} junk': "invalid_json", '{"a":1}{"b":2}': "invalid_json", '{"a":1},{"b":2}': "invalid_json",
        '{"text":"a\nb"}': "invalid_json", "[1] junk": "invalid_json", "42 abc": "invalid_json", "[1]": "not_object",
        "null": "not_object", " ": "blank"}
    rows = spark.createDataFrame(list(enumerate(cases)), "seq int, value string")
    found = with_parsed(rows).select("seq", malformed_reason()).orderBy("seq").collect()
    assert [row[1] for row in found] == list(cases.values())


def test_counts_shuffle_no_text(spark):
    plan = feed_plans.posts_per_language_window(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "HashAggregate(keys" in line]
    assert keys and not any(re.search(r"\b(text|tags)#", line) for line in keys)


def test_keyword_matches_every_sigma(spark):
    posts = spark.createDataFrame([("\u039f\u0394\u039f\u03a3",), ("x",)], "text string")
    assert ps.filter_by_keyword(posts, "\u03bf\u03b4\u03bf\u03c3").count() == 1


def test_gate_never_shuffles_posts_by_language_alone(spark):
    posts = messages(spark, FEED)
    pairs = gate.parse_control_lines(control_lines(spark, [(1, "en=true")]))
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    for name, value in zip(kept, ("-1", "false"), strict=True):
        spark.conf.set(name, value)
    try:
        plan = gate.gated_posts(ps.extract_posts(posts), pairs)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    lines = plan.splitlines()
    by_language = [i for i, line in enumerate(lines) if re.search(r"hashpartitioning\(language#\d+, \d+\)", line)]
    # What is shuffled by language alone comes from the control lines: below it no post text is read.
    for i in by_language:
        depth = lines[i].index("Exchange")
        below = next((j for j in range(i + 1, len(lines)) if re.search(r"[A-Z]", lines[j]) and re.search(r"[A-Z]", lines[j]).start() <= depth), len(lines))
        assert not any("text" in line for line in lines[i:below])
    assert any(re.search(r"hashpartitioning\(language#\d+, b#", line) for line in lines)


def test_switch_off_audit_orders_equal_times(spark):
    # Made-up lines: off and on again in one second, off by a line that repeats the key, and off for good.
    lines = control_lines(spark, [(1, "en=true"), (30, "en=false"), (30, "en=true"), (61, "en=true,en=false"), (70, "en=false"), (5, "de=false")])
    authors = spark.createDataFrame([(101, "ann"), (103, "")], "seq long, operator string")
    found = gate.switch_off_audit(ps.extract_posts(messages(spark, FEED)), gate.parse_control_lines(lines), authors, bucket_seconds=7)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("en", 101, "ann", at(30), at(30), 0), ("en", 103, "", at(61), None, 1)]
