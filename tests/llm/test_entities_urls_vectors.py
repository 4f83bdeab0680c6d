"""Surrogates, preferences, secrets, URLs and vectors on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import preferences, secrets, surrogates, topk, urls

# All persons, addresses, numbers and keys below are made up for these tests.
MENTIONS = (
    "Mrs Anna Schmidt (anna.s@mail.example.com, +1 (017) 555-7713) and Mr Schmidt use 97.51.17.173, "
    '4417 1234 5678 9113 and token = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2".'
)


def test_surrogates_are_consistent_distinct_and_typed():
    made = surrogates.Surrogates(b"key")
    hidden = surrogates.hide_entities(MENTIONS, made)
    for own in ("Anna", "Schmidt", "anna.s@", "017", "97.51", "4417", "f33e61083"):
        assert own not in hidden
    assert hidden == surrogates.hide_entities(MENTIONS, surrogates.Surrogates(b"key"))
    assert hidden != surrogates.hide_entities(MENTIONS, surrogates.Surrogates(b"other key"))
    given, family = hidden.split(" ")[1:3]
    assert given in surrogates.GIVEN_NAMES[0] and f"Mr {family}" in hidden
    assert [kind for *_, kind in surrogates.entities(hidden)] == [kind for *_, kind in surrogates.entities(MENTIONS)]
    addresses = {made.ip(f"10.0.{a}.{b}") for a in range(8) for b in range(256)}
    assert len(addresses) == 8 * 256
    assert len({made.name(x) for names in surrogates.GIVEN_NAMES for x in map(str.lower, names)}) == 48
    card = "".join(c for c in made.card("4417123456789113") if c.isdigit())
    assert int(card[-1]) == surrogates.check_digit(card[:-1])


def test_lone_names_and_national_numbers_are_hidden():
    # Made-up persons and numbers.
    made = surrogates.Surrogates(b"key")
    text = "Schmidt called. Mr Schmidt wrote. SCHMIDT's sister Anna Weber left; Anna and Weber, not Schmidts or Webern."
    name, given, other = (made.name(x).capitalize() for x in ("schmidt", "anna", "weber"))
    assert surrogates.hide_entities(text, made) == (
        f"{name} called. Mr {name} wrote. {name.upper()}'s sister {given} {other} left; {given} and {other}, not Schmidts or Webern."
    )
    for number in ("(017) 555-7713", "017-555-7713", "555.017.7713", "0170 5557713", "030/555 7713"):
        hidden = surrogates.hide_entities(f"Call {number}.", made)
        assert number not in hidden and [k for *_, k in surrogates.entities(hidden)] == ["national"]
    for other in ("on 2024-01-12 at 10:30", "0123 4567 8901 2345", "v1.20.300", "1 000 000 of 25.000.000"):
        assert "national" not in [kind for *_, kind in surrogates.entities(other)]


def test_ordinary_words_are_no_names():
    # Made-up persons with names that are words, too.
    made = surrogates.Surrogates(b"key")
    new = lambda name: made.name(name.lower()).capitalize()
    for text, hidden in {
        "Dr House went to the House on Monday.": f"Dr {new('House')} went to the House on Monday.",
        "Daniel The Great. The end. The dog.": f"{new('Daniel')} The Great. The end. The dog.",
        "Mrs Stone sat on a stone. Stone is hard.": f"Mrs {new('Stone')} sat on a stone. Stone is hard.",
        "Anna called Peter.": f"{new('Anna')} called {new('Peter')}.",
        "Mr The. And The rest.": "Mr The. And The rest.",
    }.items():
        assert surrogates.hide_entities(text, made) == hidden


def test_names_stay_equal_or_different_across_texts():
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=rng.randint(4, 7))).capitalize() for _ in range(400)]
    made = surrogates.Surrogates(b"key")
    found = {}
    for _ in range(2000):  # made-up persons
        name = rng.choice(names)
        hidden = surrogates.hide_entities(f"Mr {name} wrote, and {name} left.", made).split(" ")
        assert hidden[1] == hidden[4] == found.setdefault(name, hidden[1])
    assert len(set(found.values())) == len(found)


def test_surrogates_leave_the_rest_alone(spark):
    rows = [(1, None, 5), (2, "", None), (3, "Nothing here. 12 of 1999, v1.2.3", 7), (3, MENTIONS, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch int")
    found = surrogates.replace_personal_data(docs)
    assert found.schema == docs.schema
    assert [tuple(r) for r in found.collect()][:3] == rows[:3]
    assert surrogates.replace_personal_data(docs.limit(0)).count() == 0


def test_preferences_render_the_common_prefix_once(spark):
    # Made-up chat turns.
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Sum?")]
    pairs = [
        (1, [*turns, ("assistant", "Four")], [*turns, ("assistant", "Five"), ("user", "No")]),
        (2, turns, turns),
        (3, None, [("user", None)]),
    ]
    schema = "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    one, same, odd = preferences.format_preferences(spark.createDataFrame(pairs, schema)).orderBy("pair_id").collect()
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum?<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["Four<|end|>\n"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["Five<|end|>\n"]
    assert (same.chosen, same.rejected, same.chosen_spans) == ("", "", [])
    assert odd.prompt == ""
    rows = spark.createDataFrame([(1, 2, "b", "y"), (1, 1, "a", None), (1, 1, "a", None)], "conv_id int, turn int, role string, text string")
    assert [tuple(t) for t in preferences.conversations(rows).first().turns] == [("a", ""), ("b", "y")]


def test_preferences_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up chat turns; few different ones, so that prefixes of all lengths are shared.
    talk = lambda: [(rng.choice(["user", "assistant"]), rng.choice(["", "ä", "so"])) for _ in range(rng.randrange(5))]
    pairs = [(i, talk(), talk()) for i in range(300)] + [(300, [("user", "long " * 100_000)], [])]
    schema = "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    made = preferences.format_preferences(spark.createDataFrame(pairs, schema))
    show = lambda turns: "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)
    for row, (_, *sides) in zip(made.orderBy("pair_id").collect(), pairs):
        same = max(n for n in range(len(sides[0]) + 1) if sides[0][:n] == sides[1][:n])
        assert row.prompt == show(sides[0][:same])
        for turns, text, spans in zip(sides, (row.chosen, row.rejected), (row.chosen_spans, row.rejected_spans)):
            assert text == show(turns[same:])
            replies = [reply + "<|end|>\n" for role, reply in turns[same:] if role == "assistant"]
            assert [text[s.start : s.end] for s in spans] == replies
    assert preferences.format_preferences(spark.createDataFrame([], schema)).count() == 0


def test_secret_model_on_held_out_findings(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):  # made-up keys and checksums
        key = hashlib.sha1(str(i).encode()).hexdigest()
        name = ["token =", "commit", "checksum of", "secret ="][i % 4]
        noise = " ".join(rng.choices("set the value here and there for every run".split(), k=4))
        rows.append((i, "config/app.py" if i % 4 in (0, 3) else "docs/log.txt", f'{noise} {name} "{key}" {noise} internationalization'))
    texts = spark.createDataFrame([*rows, (900, None, None), (901, None, "")], "doc_id long, path string, text string")
    found = secrets.findings(texts)
    assert found.count() == 800
    truth = "CAST(length(candidate) = 40 AND doc_id % 4 IN (0, 3) AS double)"
    model = secrets.fit_secret_model(found.where("doc_id < 300").selectExpr("*", f"{truth} AS label"), texts)
    judged = secrets.scan_for_secrets(texts.where("doc_id >= 300"), model).selectExpr("secret", f"{truth} = 1 AS true_secret")
    assert judged.where("secret <> true_secret").count() <= 4


def test_findings_match_brute_force(spark):
    rng = random.Random(3)
    # Made-up words and keys, marks around them included.
    words = ["is", "Token", "(key)", "=", '"', "a" * 16, "b-_/+=" * 3, '"' + "C9" * 9 + '";', "ä" * 20, "x" * 20 + "," + "y" * 20]
    rows = [(i, None if i % 3 else "p/q", " ".join(rng.choices(words, k=rng.randrange(12)))) for i in range(60)]
    rows += [(60, "long", "word " * 50_000 + "k" * 16), rows[5], (None, None, "z" * 17)]
    bare = lambda w: re.sub(r"(?<=\w)\W+\Z|\A\W+(?=\w)", "", w.lower(), flags=re.ASCII)
    expected = [
        (i, path or "", at, key, [*map(bare, split[max(at - 3, 0) : at])], [*map(bare, split[at + 1 : at + 3])])
        for i, path, text in rows
        for split in [text.split(" ")]
        for at, word in enumerate(split)
        for key in re.findall(r"[A-Za-z0-9+/_=-]{16,}", word)
    ]
    found = secrets.findings(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert Counter(map(str, map(tuple, found.collect()))) == Counter(map(str, expected))


def test_language_counts_all_words(spark):
    texts = [("The cat, the dog",), ("the " + "q" * 16,), (None,), ("",)] + [("ab ab",)] * 50
    language = secrets.learn_language(spark.createDataFrame(texts, "text string"))
    assert language.dictionary == ["cat", "dog", "the"]
    size = len(secrets.CHARACTERS) + 1
    a, b = (secrets.CHARACTERS.index(c) + 1 for c in "ab")
    # "a" is followed by "b" a hundred times and by "t" once.
    assert math.isclose(language.transitions[a * size + b], math.log(101 / (101 + size)))
    empty = secrets.learn_language(spark.createDataFrame([], "text string"))
    assert empty.dictionary == [] and len(set(empty.transitions)) == 1


def test_repeated_labelled_rows_count_once(spark):
    # Made-up findings; one of them makes up most of the rows.
    rows = [(1, "commit " + 20 * "a")] * 300 + [(i, "token " + 20 * "b") for i in range(2, 52)]
    found = secrets.findings(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'' AS path"))
    labelled = found.selectExpr("*", "CAST(doc_id = 1 AS double) AS label")
    assert secrets.sampled(labelled, 1000).count() == 51
    assert secrets.sampled(labelled, 20).count() <= 20


def test_secret_scan_without_labels_of_both_kinds(spark):
    rows = [(1, None, "commit " + 40 * "a"), (2, "x", None)]  # a made-up revision
    texts = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = secrets.findings(texts)
    for labelled in (found.selectExpr("*", "0D AS label"), found.selectExpr("*", "CAST(NULL AS double) AS label")):
        model = secrets.fit_secret_model(labelled, texts)
        assert [tuple(r) for r in secrets.scan_for_secrets(texts, model).collect()] == [(1, 1, 40 * "a", None, True)]
        assert secrets.scan_for_secrets(texts.limit(0), model).count() == 0


def test_url_rules_and_list(spark):
    pages = [
        (1, "http://a.example.org/es/1"), (2, "https://example.org/en/12?x"), (3, "http://EXAMPLE.org/en/2"),
        (4, "http://x.com/de/1"), (5, "http://x.net/bad/?utm_source=a#top"), (6, "http://x.net/good"),
        (7, None), (8, "no address"), (9, "http://x.org"), (5, "http://x.net/bad/?utm_source=a#top"),
    ]
    table = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, key string")
    blocked = spark.createDataFrame([("https://www.x.net/bad",), (None,)], "url string")
    found = sorted((r.page_id, r.rule, r.verdict) for r in urls.judge_urls(table, blocked).collect())
    assert found == sorted([
        (1, "example.org/es/", "block"), (2, "example.org/en/1", "block"), (3, "org/", "allow"), (4, "com/de/", "block"),
        (5, None, "block"), (5, None, "block"), (6, None, "allow"), (7, None, "allow"), (8, None, "allow"), (9, None, "allow"),
    ], key=lambda x: x[0])
    assert urls.judge_urls(table, blocked.limit(0)).where("verdict = 'block'").count() == 3


@pytest.mark.parametrize("broadcast_blocks", [0, urls.BROADCAST_BLOCKS])
def test_bloom_filter_passes_every_listed_key(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(urls, "BROADCAST_BLOCKS", broadcast_blocks)
    keys = spark.range(5000).selectExpr("IF(id = 0, NULL, concat('u', id)) AS key", "id")
    listed = keys.where("id > 0 AND hash(key) % 3 = 0").select("key")
    tested = urls.with_possible_hits(keys, listed)
    assert tested.count() == 5000
    possible = tested.where("possible")
    assert listed.join(possible, "key", "left_anti").count() == 0
    assert possible.count() < 1.2 * listed.count()


def test_url_verdicts_match_brute_force(spark):
    rng = random.Random(4)
    hosts = ["example.org", "a.EXAMPLE.org", "notexample.org", "shop.com", "www.shop.com", "x.net", "www.x.net", "", "com"]
    tails = ["", "/", "/es/", "/es", "/en/12", "/de/a", "/fr/", "/p", "/p/", "?b=1", "/p?utm_id=2", "/p?b=1&utm_id=2#x", "#x"]
    address = lambda: rng.choice(["http://", "https://", ""]) + rng.choice(hosts) + rng.choice(tails)
    pages = [(i, None if i % 50 == 0 else address()) for i in range(1500)]
    blocked = [address() for _ in range(40)]

    def parts(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        return host.lower(), re.split("[?#]", rest[len(host) :])[0]

    def page(url):
        if not url or "://" not in url:
            return None
        host, path = parts(url)
        query = url.split("#")[0].partition("?")[2]
        kept = "&".join(p for p in query.split("&") if not p.startswith("utm_"))
        return host.removeprefix("www.") + path.rstrip("/"), kept

    def verdict(url):
        host, path = parts(url)
        fits = [r for r in urls.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        if fits:
            return max(fits, key=lambda r: len(r.host + r.path)).verdict
        return "block" if page(url) and page(url) in {page(b) for b in blocked} else "allow"

    table = spark.createDataFrame(pages, "page_id long, url string")
    judged = urls.judge_urls(table, spark.createDataFrame([(b,) for b in blocked], "url string")).collect()
    assert sorted((r.page_id, r.host, r.path, r.verdict) for r in judged) == [(i, *parts(u), verdict(u)) for i, u in pages]
    assert urls.judge_urls(table.limit(0), table.select("url")).count() == 0


def test_nearest_vectors_match_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(300)]
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (350, [1.0, 2.0]), (None, [1.0] * 6), (400, [3e30] * 7), (401, [3e30] * 7)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = topk.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors).collect()
    matrix = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = {(400, 1, 401, 2**63 - 1)}
    for q in range(0, 300, 50):
        order = sorted((-int(s), i) for i, s in enumerate(matrix @ matrix[q]) if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert topk.nearest_vectors(vectors.limit(0), vectors).count() == 0
