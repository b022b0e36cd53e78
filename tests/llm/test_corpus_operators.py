"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelpulse.llm import decontamination, fuzzy_lines, language_codes, license_scan, piece_codec, quality_model, repeated_spans, simhash_dedup, url_filter, winnowing
from reelpulse.llm.word_columns import simhash

SCHEMA = "doc_id bigint, text string, lang string, id string, row int, tag string, key int, node int"


def words(rng: random.Random, count: int, size: int = 400) -> list[str]:
    """Made-up words from a small vocabulary."""
    return ["".join(random.Random(rng.randrange(size)).choices(string.ascii_lowercase, k=6)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    passage, base = " ".join(words(rng, 50)), words(rng, 160)
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, "  \n\t "), (3, "one"), (4, "One"), (5, " ".join(words(rng, 20_000, 10**6)))]
    rows += [(10 + i, " ".join(words(rng, 90))) for i in range(12)]
    rows += [(30 + i, f"{' '.join(words(rng, 30))} {passage}\n{' '.join(words(rng, 30))}") for i in range(4)]
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(160)] = f"edit{i % 25}"
        rows.append((50 + i, " ".join(copy)))
    rows += [(100, rows[8][1]), (101, "ñandú überall 日本語 " * 9), (102, "a b " * 40), (None, "no id here"), (None, "no id here")]
    rows += [(103, " ".join(words(rng, 34))), (104, " ".join(words(rng, 35)))]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, None, "x", 1, "y", 2, 3) for i, text in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def reference_fingerprint(text: str | None) -> int:
    parts = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "").split()
    runs = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(documents, texts):
    prints = [reference_fingerprint(text) for _, text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = defaultdict(lambda: float("inf"))
    for g, (i, _) in zip(group, texts, strict=True):
        smallest[g] = min(smallest[g], i if i is not None else float("inf"))
    expected = Counter((i, f"{p:016x}", smallest[g] if smallest[g] < float("inf") else None) for (i, _), p, g in zip(texts, prints, group, strict=True))
    assert Counter(map(tuple, simhash_dedup.near_copies(documents).collect())) == expected


def test_one_document_of_each_group_stays(documents, empty):
    groups = {row.component_id for row in simhash_dedup.near_copies(documents).collect()}
    kept = simhash_dedup.without_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(map(str, (row.doc_id for row in kept.collect()))) == sorted(map(str, groups))
    assert simhash_dedup.without_near_copies(empty).count() == 0


@pytest.mark.parametrize("distance", [2, 3, 5])
def test_deletion_keys_meet_within_distance(spark, distance):
    rng = random.Random(distance)
    pairs = []
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), distance):
            b ^= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    rows = spark.createDataFrame(pairs, "a bigint, b bigint")
    keys = rows.select(simhash_dedup.deletion_keys(rows.a, distance).alias("a"), simhash_dedup.deletion_keys(rows.b, distance).alias("b"))
    assert keys.where("not arrays_overlap(a, b)").count() == 0


def test_repeated_spans_equal_brute_force(documents, texts, empty):
    cut = [(text or "").encode().split() for _, text in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in cut for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, _), parts in zip(texts, cut, strict=True):
        gone = {j for i in range(len(parts) - 34) if seen[tuple(parts[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(parts) if i not in gone).decode()
        expected[doc_id, len(parts), len(gone), kept] += 1
    assert sum(n for (_, _, gone, _), n in expected.items() if gone) > 40
    assert Counter(map(tuple, repeated_spans.without_repeated_spans(documents).collect())) == expected
    assert repeated_spans.without_repeated_spans(empty).count() == 0


def test_winnowing_picks_rightmost_minimum_of_every_window():
    rng = random.Random(3)
    for text in ["", "a", "ab" * 60, "x" * 200, "".join(rng.choices("abc", k=700)), "ñé日" * 50]:
        positions, _ = winnowing.winnow(text, 5, 8)
        grams = [text[i : i + 5] for i in range(max(1, len(text) - 4))] if text else []
        value = {gram: winnowing.winnow(gram, 5, 8)[1][0] for gram in set(grams)}
        windows = range(max(1, len(grams) - 7)) if grams else []
        expected = sorted({min(range(s, min(s + 8, len(grams))), key=lambda i: (value[grams[i]], -i)) for s in windows})
        assert positions.tolist() == expected


def test_edits_take_the_next_document(documents, texts, empty):
    rows = [(i, text) for i, text in texts if i is not None]
    ordered = sorted(rows, key=lambda row: -row[0])
    found = {row.doc_id: row for row in winnowing.edit_robustness(documents).collect() if row.doc_id is not None}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        row = found[doc_id]
        assert (row.n_chars, row.edited_text) == (len(text), text[: len(text) - half] + following[:half])
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        assert row.near_next == 1 or text != following
    assert winnowing.edit_robustness(empty).count() == 0
    assert winnowing.fingerprints(documents).count() == len(texts)


def test_language_codes_on_held_out_texts(spark, documents, empty):
    rng = random.Random(1)
    # Made-up languages, each with syllables of its own.
    syllables = {"aa": ["the", "ing", "tion"], "bb": ["sch", "ung", "keit"], "cc": ["eau", "ment", "que"], "dd": ["ción", "mente", "rr"], "ee": ["ssa", "kka", "yö"]}
    made = [(i, " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30)), lang) for i, lang in enumerate(sorted(syllables) * 40)]
    table = spark.createDataFrame([*made, (900, None, "aa"), (901, "1234 !", "bb"), (902, "thing", None)], "doc_id bigint, text string, lang string")
    model = language_codes.fit(table.where("doc_id % 7 != 1 or doc_id > 500"))
    found = {row.doc_id: row for row in language_codes.predict(table, model).collect()}
    held_out = [(i, lang) for i, _, lang in made if i % 7 == 1]
    assert sum(found[i].lang_pred == lang for i, lang in held_out) == len(held_out)
    assert (found[900].lang_pred, found[900].score, found[901].lang_pred) == ("und", 0.0, "und")
    assert language_codes.with_known_language(table, model).count() == len(made) + 1
    nothing = language_codes.fit(documents)
    assert {row.lang_pred for row in language_codes.predict(documents, nothing).collect()} == {"und"}
    assert language_codes.predict(empty, model).count() == 0


def test_documents_stay_unless_they_fit_no_language(spark):
    rng = random.Random(4)
    # Made-up languages, and made-up texts in letters that none of them uses.
    syllables = {"aa": ["the", "ing", "tion"], "bb": ["sch", "ung", "keit"], "cc": ["eau", "ment", "que"], "dd": ["ción", "mente", "rr"]}
    made = [(i, " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(60)), lang) for i, lang in enumerate(sorted(syllables) * 30)]
    foreign = [(1000 + i, "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω ", k=900)), None) for i in range(40)]
    table = spark.createDataFrame([*made, *foreign], "doc_id bigint, text string, lang string")
    kept = {row.doc_id for row in language_codes.with_known_language(table, language_codes.fit(table.where("doc_id % 7 <> 1"))).collect()}
    assert {i for i, *_ in made} <= kept
    assert sum(i in kept for i, *_ in foreign) < 20
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert language_codes.with_known_language(unlabelled, language_codes.fit(unlabelled)).count() == table.count()


def test_quality_model_separates_held_out_texts(spark, documents, empty):
    rng = random.Random(2)
    good = [" ".join(words(rng, 60)).capitalize() + "." for _ in range(300)]
    bad = [("BUY NOW!!! " * rng.randrange(3, 30)) + str(rng.random()) for _ in range(100)]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    model = quality_model.fit(table(good[:100]), table([*good[100:200], *bad[:50]]), 0.67)
    scores = [row.score for row in quality_model.score(table([*good[200:], *bad[50:]]), model).orderBy("doc_id").collect()]
    assert sum(s >= 0.5 for s in scores[:100]) >= 95 and sum(s < 0.5 for s in scores[100:]) >= 47
    assert all(0 <= row.score <= 1 for row in quality_model.score(documents, model).collect())
    assert quality_model.fit(empty, documents, 0.5) is None
    assert {row.score for row in quality_model.score(documents, None).collect()} == {0.5}


def test_license_scan_finds_every_phrase(spark, documents, texts, empty):
    notice = license_scan.NOTICES[0][1].split()
    rows = [
        (1, "The MIT License. mit\nlicense! MITlicense, mit  License", 3, ["mit"]),
        (2, "GNU General Public License and Apache-License", 2, ["apache", "gpl"]),
        (3, "general public", 0, []),
        (4, "so " * 40 + " ".join(notice[:9] + ["really"] + notice[9:]), 0, ["mit"]),
        (5, None, 0, []),
        (6, "", 0, []),
        (7, "\x00mit\x7flicense éapache license", 1, ["mit"]),
    ]
    found = {row.doc_id: row for row in license_scan.scan(spark.createDataFrame([row[:2] for row in rows], "doc_id bigint, text string")).collect()}
    for doc_id, _, exact, labels in rows:
        assert sum(span.exact for span in found[doc_id].spans) == exact
        assert sorted({span.label for span in found[doc_id].spans}) == labels
    assert [span.first_word for span in found[1].spans if span.exact] == [1, 3, 6]
    assert license_scan.scan(documents).count() == len(texts)
    assert license_scan.scan(empty).count() == 0


def test_url_rules_and_trees(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/"),
        "https://m.example.net/en/1?x=/de/": ("m.example.net", "/en/1", "example.net/en/"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "http://example.com/de/?q": ("example.com", "/de/", "example.com/de/"),
        "http://b.net?x": ("b.net", "", None),
        "b.net/en/": ("", "", None),
        "x://org/fr/#://net/": ("org", "/fr/", "org/fr/"),
        None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id bigint, url string, host string")
    found = url_filter.judge(pages, rules).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule) for row in found] == list(urls.values())
    assert all(row.verdict == dict(rules)[row.rule] if row.rule else row.verdict in ("allow", "block") for row in found)
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    # Made-up labels: addresses with many digits are blocked.
    known = [(f"http://site{i}.test/{'9' * 12 if i % 2 else 'page'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    rest = spark.createDataFrame([("http://other.test/999999999999/3",), ("http://other.test/page/4",)], "url string")
    assert [row.verdict for row in url_filter.judge(rest, [], spark.createDataFrame(known, "url string, verdict string")).collect()] == ["block", "allow"]


def test_suffixes_count_over_all_labelled_addresses(spark):
    # Made-up labels: half of the suffixes are blocked, and the trees see few of them.
    known = [(f"http://site.s{i}/{page}", "block" if i % 2 else "allow") for i in range(200) for page in range(2)]
    rest = spark.createDataFrame([(i, f"http://site.s{i}/2") for i in range(100, 200)], "page int, url string")
    found = url_filter.judge(rest, [], spark.createDataFrame(known, "url string, verdict string"), fit_rows=80).collect()
    assert all(row.verdict == ("block" if row.page % 2 else "allow") for row in found)


@pytest.mark.parametrize("odd", ["", " ", "  a", "a  b   c", "\n a", " \n", "日本語 テスト", "a▁b ▁", "\x00a", "<s> </s> <0x41>", "😀😀 é́", "the" * 300, "x " * 40, " " * 70])
def test_pieces_equal_the_library(odd):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    codec, library = piece_codec.PieceCodec(model), SentencePieceProcessor(model_file=model)
    ids = codec.encode_batch([odd])[0].tolist()
    assert ids == library.encode(odd)
    for some in (ids, ids[1:], [200, 150, 229, *ids]):
        assert codec.decode(some) == library.decode(some)


def test_remembered_forms_stay_few(monkeypatch):
    monkeypatch.setattr(piece_codec, "REMEMBERED_CHARACTERS", 100)
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    codec, library = piece_codec.PieceCodec(model), SentencePieceProcessor(model_file=model)
    for number in range(200):
        text = f"often number{number} number{number // 2}"
        assert codec.encode_batch([text])[0].tolist() == library.encode(text)
        assert len(codec.remembered) + len(codec.remembered.older) <= 40
    assert "▁often" in codec.remembered or "▁often" in codec.remembered.older


def test_pieces_of_whole_documents(documents, texts, empty):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    expected = Counter((i, tuple(library.encode(text or "")), text or "") for i, text in texts)
    assert Counter((row.doc_id, tuple(row.ids), row.decoded) for row in piece_codec.encode_and_decode(documents, model).collect()) == expected
    assert piece_codec.encode_and_decode(empty, model).count() == 0


def test_benchmark_items_equal_all_windows(spark, documents, texts, empty):
    rng = random.Random(11)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([5, 7, 12, 40, 41, 90])]
    items += [(20, items[3][1].upper()), (21, None), (22, "too short"), (23, "")]
    changed = items[5][1].split()
    changed[45] = "changed"
    rows = [(200 + i, f"{' '.join(words(rng, 31))} {text}, {' '.join(words(rng, 17))}") for i, text in items[:6]]
    rows += [(300, " ".join(changed)), (301, " ".join(changed[:60])), (302, " ".join(items[3][1].split()[3:]))]
    table = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.find_benchmark_items(table, benchmark).collect()}

    def bag(parts: list[str]) -> Counter:
        return Counter(tuple(parts[i : i + 5]) for i in range(len(parts) - 4))

    expected = set()
    for doc_id, text in [*texts, *rows]:
        parts = (text or "").replace(",", " ").lower().split()
        if len(parts) > 1000:
            continue
        for item_id, item in items:
            own = bag((item or "").lower().split())
            size = len((item or "").split())
            windows = [bag(parts[s : s + size]) for s in range(max(1, len(parts) - size + 1))] if own else []
            if any((own & w).total() >= 0.8 * (own | w).total() for w in windows):
                expected.add((doc_id, item_id))
    assert {(200, 0), (203, 20), (300, 5), (302, 3)} <= expected
    assert found == expected
    kept = {row.doc_id for row in decontamination.without_benchmark_items(table, benchmark).collect()}
    assert kept == {i for i, _ in [*texts, *rows]} - {i for i, _ in expected}
    assert decontamination.find_benchmark_items(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_items(table, benchmark.limit(0)).count() == 0


def test_lines_keep_one_of_each_group(spark, documents, texts, empty):
    rng = random.Random(5)
    long = words(rng, 300)
    edited = [*long[:150], "edited", *long[151:]]
    rows = [
        (1, f"First line here\n\n{' '.join(long)}\nfirst  LINE here"),
        (2, f"{' '.join(edited)}\nOwn words only\n   "),
        (3, "FIRST line HERE"),
        (4, None),
        (5, ""),
    ]
    found = {row.doc_id: row for row in fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].text == f"First line here\n\n{' '.join(long)}"
    assert found[2].text == "Own words only\n   "
    assert (found[3].text, found[3].n_lines, found[3].n_removed) == ("", 1, 1)
    assert (found[4].text, found[4].n_lines, found[5].text) == (None, 0, "")
    assert fuzzy_lines.without_repeated_lines(documents).count() == len(texts)
    assert fuzzy_lines.without_repeated_lines(empty).count() == 0


def test_line_fingerprints_count_every_word_once(spark):
    rng = random.Random(6)
    lines = [" ".join(words(rng, n)) for n in (1, 7, 119, 120, 121, 400, 3000)] + ["same " * 500]
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")
    found = {row.place.line_no: row.fingerprint for row in fuzzy_lines.fingerprinted_lines(table, "doc_id", "text").collect()}
    for number, line in enumerate(lines):
        hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(line.split())]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[number] % (1 << 64) == expected




def test_simhash_sets_the_bits_that_most_hashes_have(spark):
    values = random.Random(3)
    arrays = [[values.getrandbits(64) - (1 << 63) for _ in range(size)] for size in (0, 1, 2, 3, 63, 64, 700, 16383, 16384)]
    found = spark.createDataFrame([(a,) for a in arrays], "hashes array<bigint>").select(simhash(F.col("hashes"))).collect()
    expected = [sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in a) > len(a)) for a in arrays]
    assert [row[0] % (1 << 64) for row in found] == expected


def test_separators_do_not_make_lines_similar(spark):
    rows = [(1, "red | blue | green | grey | pink"), (2, "one | two | three | four | five"), (3, "one  | two | three | four | five")]
    found = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {row.doc_id: row.n_removed for row in found} == {1: 0, 2: 0, 3: 1}


def test_lines_with_edits_equal_all_pairs(spark):
    rng = random.Random(8)
    lines = ["the end.", "then end.", "see you", "made-up line of few words", "mado-up lime of few words"]
    for count in range(8, 51, 3):
        line = words(rng, count, 10**6)
        lines.append(" ".join(line))
        line[rng.randrange(count)] = "edited"
        lines.append(" ".join(line))
        for place in rng.sample(range(count), count // 6):
            line[place] = "change"
        lines.append(" ".join(line))
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    a, b = table.toDF("a", "text_a"), table.toDF("b", "text_b")
    allowed = F.greatest(F.length("text_a"), F.length("text_b")) * 0.2
    similar = a.join(b, F.col("a") < F.col("b")).where(F.levenshtein("text_a", "text_b") <= allowed).select("b").distinct()
    found = fuzzy_lines.without_repeated_lines(table).where("n_removed > 0")
    assert {row.doc_id for row in found.collect()} == {row.b for row in similar.collect()}
