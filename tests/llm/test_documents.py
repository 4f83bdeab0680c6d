"""Document operators against brute force, on made-up rows with odd cases."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import lines, packing, passages, quality, simhash, tokens
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, h1 int, words string"


def made_up_texts():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "Thing", "étude,", "it's", "don't.", "x<|endoftext|>y", "Ångstrom", "42nd", "###", "ß"]
    texts = [None, "", " \n\t ", "one", "two words", "a b   c", "<|endoftext|>", "x" * 3000]
    texts += [" ".join(rng.choices(vocabulary, k=n)) + rng.choice(["", "\n", " ."]) for n in (3, 60, 200, 900, 9000)]
    passage = "\n".join("line %d %s" % (i, " ".join(rng.choices(vocabulary, k=12))) for i in range(8))
    texts += [passage, passage, "first\n" + passage + "\nlast", "a\na\na\na\na", "\n\n\n\n\n"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "other") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_measures(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text or "") if w]
    runs, covered, seen, repeated = Counter(zip(words, words[1:], words[2:])), set(), set(), 0
    for i in range(len(words) - 2):
        if runs[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0d]", line):
            repeated += line in seen
            seen.add(line)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, repeated, len(covered)


def test_quality_measures(docs, spark):
    rows = quality.judge_documents(docs).collect()
    assert len(rows) == docs.count()
    texts = dict(enumerate(made_up_texts()))
    for r in rows:
        if r.doc_id is not None:
            found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert found == brute_measures(texts[r.doc_id]), r.doc_id
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.kept and r.base_failed)
    assert quality.judge_documents(empty(spark)).count() == 0


def test_stop_words_count_with_marks_around_them(spark):
    text = " ".join(f"word{i}" for i in range(54)) + " para. no, «Der» (the) ¿Que? “of”"
    row = quality.judge_documents(spark.createDataFrame([(1, text, 1, "")], SCHEMA)).first()
    assert row.stop_word_ratio == 6 / 60 and row.kept


def test_quality_verdict_can_be_filtered(docs):
    kept = quality.rate_documents(docs).where("kept").select("document.*")
    assert kept.columns == docs.columns


@pytest.mark.parametrize("cut_repeats", [lines.drop_repeated_lines, passages.drop_repeated_passages])
def test_repeated_passages_keep_first_instance(docs, spark, cut_repeats):
    cut = cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    found = {r.doc_id: r.text for r in cut.collect()}
    texts = made_up_texts()
    passage = len(texts) - 5
    assert found[passage] == texts[passage]
    assert found[passage + 1] == ""
    assert found[passage + 2] == "first\nlast"
    assert found[passage + 3] == "a"
    assert found[passage + 4] == texts[passage + 4]
    assert all(found[i] == texts[i] for i in range(passage))
    assert cut_repeats(empty(spark)).count() == 0


def without_repeats(texts, window, across):
    """Units of every text that no later copy of a window covers; ``across``: within one text nothing repeats."""
    seen, left = {}, []
    for i, units in enumerate(texts):
        covered = set()
        for at in range(len(units) - window + 1):
            own = tuple(units[at : at + window])
            if seen.setdefault(own, i) != i or (not across and (own, i) in seen):
                covered |= set(range(at, at + window))
            seen[own, i] = True
        left.append([x for at, x in enumerate(units) if at not in covered])
    return left


def test_line_and_word_windows_match_brute_force(spark):
    # Made-up texts that share stretches of all lengths, cut out of each other.
    rng = random.Random(11)
    texts = []
    for i in range(80):
        words = [f"w{i}x{k}" for k in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3) if texts else 0):
            other = rng.choice(texts)
            start, at = rng.randrange(len(other) + 1), rng.randrange(len(words) + 1)
            words[at:at] = other[start : start + rng.choice([2, 20, 49, 50, 51, 130])]
        texts.append(words)
    docs = lambda joined: spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(joined)], SCHEMA)
    by_line = lines.drop_repeated_lines(docs("\n".join(words) for words in texts)).collect()
    expected = without_repeats(texts, 3, across=False)
    assert {r.doc_id: r.text for r in by_line} == {i: "\n".join(units) for i, units in enumerate(expected)}
    by_word = passages.drop_repeated_passages(docs(" ".join(words) for words in texts)).collect()
    expected = without_repeats(texts, 50, across=True)
    assert {r.doc_id: r.text.split() for r in by_word} == dict(enumerate(expected))


def test_repeated_words_go_wherever_they_start(spark):
    word = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared, short = " ".join(word("s", 60)), " ".join(word("t", 49))
    broken = shared.replace(" s20 ", "\ns20 ").replace(" s40 ", "  s40\n")
    long = word("l", 400)
    texts = [
        f"one {shared} two {short}",
        f"three\nfour {broken} five\nsix {short}",
        shared,
        shared,
        f"seven\n{shared}\neight",
        " ".join(long),
        " ".join(["nine", *long[100:333], "ten"]),
        " ".join(60 * ["again"]),
        " ".join(word("p", 30) * 3),
    ]
    docs = spark.createDataFrame([(i, text, 1, "") for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert found == {
        0: texts[0], 1: f"three\nfour \nfive\nsix {short}", 2: "", 3: "", 4: "seven\neight", 5: texts[5], 6: "nine ten",
        7: texts[7], 8: texts[8],
    }


@pytest.mark.parametrize("bucket_limit", [4096, 1])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, bucket_limit):
    monkeypatch.setattr(simhash, "FREQUENT_SHARE", 20)  # so that there are frequent fingerprints and others
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=300)
    texts = [None, "", "x", "X", "one two"]
    for _ in range(60):
        near = list(base)
        near[rng.randrange(300)] = rng.choice(words)
        texts += [" ".join(near), " ".join(rng.choices(words, k=40))]
    rows = [(i, text, 0, "") for i, text in enumerate(texts)]
    prints = [simhash.fingerprint((t or "").encode(), 3) & 2**64 - 1 for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), bucket_limit=bucket_limit).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: ("%016x" % prints[i], group[i]) for i in range(len(texts))
    }


def test_near_duplicates_odd_rows(docs, spark):
    assert simhash.near_duplicate_groups(docs).count() == docs.count()
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(docs, max_distance=3)


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)] + [(100, 100), (None, 5)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def library_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    tokenizer.no_truncation()
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_token_round_trip_is_that_of_the_library(docs, spark):
    texts = dict(enumerate(made_up_texts()))
    for r in tokens.token_round_trip(docs, tokens.default_tokenizer()).collect():
        if r.doc_id is not None:
            ids, text = library_ids(texts[r.doc_id])
            assert np.frombuffer(r.ids, "<u4").tolist() == ids, r.doc_id
            assert r.text == text
    encoded = tokens.encode_documents(docs, tokens.default_tokenizer())
    assert tokens.decode_documents(encoded, tokens.default_tokenizer()).count() == docs.count()
    assert tokens.token_round_trip(empty(spark), tokens.default_tokenizer()).count() == 0


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, key):
            self.looked_up += 1
            return super().__getitem__(key)

    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    encoder.words = Counted(encoder.words)
    texts = ["odd\x0bwhite\x0c space\r\n again\t again " * 50, "", " \t", "odd"]
    expected = [np.array(library_ids(text)[0], "<u4").tobytes() for text in texts]
    assert encoder.encode([text.encode() for text in texts]) == expected
    assert encoder.words.looked_up <= 5  # four words and the empty one


def test_packing_is_gapless_and_complete(docs, spark):
    size = 512
    texts = dict(enumerate(made_up_texts()))
    rows = packing.pack_documents(docs, tokens.default_tokenizer(), size).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        if r.doc_id is not None:
            own = (library_ids(texts[r.doc_id])[0] + [1])[r.start : r.start + size]
            assert (r.start, r.length) == (r.piece * size, len(own))
            assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
    assert max(ends.values()) <= size
    assert sum(sorted(ends.values())[:2]) > size  # no two sequences would fit into one
    assert packing.pack_documents(empty(spark), tokens.default_tokenizer()).count() == 0


def test_fullest_combination_matches_search():
    rng = random.Random(9)
    for _ in range(50):
        left = Counter(rng.choices(range(2, 30), k=6))
        room = rng.randrange(60)
        chosen = packing.fullest(sorted(left, reverse=True), left, room)
        sums = {0}
        for length in left.elements():
            sums |= {s + length for s in sums}
        assert all(chosen[x] <= left[x] for x in chosen)
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)


def test_many_pieces_need_no_more_sequences_than_their_tokens():
    rng = random.Random(4)
    counts = Counter(min(4096, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(20_000))
    counts = {min(length, 4096): n for length, n in counts.items()}
    slots = packing.plan_sequences(counts, 4096)
    last = max(sequence for _, _, sequence, _, _ in slots)
    total = sum(length * n for length, n in counts.items())
    assert last + 1 <= -(-total // 4096)
