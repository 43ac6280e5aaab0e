"""The text operators against plain versions of themselves, on small rows and odd ones."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from authtally.llm import decontamination, likelihood, near_duplicates, neighbours, packing, personal_data, quality, quotations, toxicity, url_lists
from authtally.llm.texts import words

ODD = [(1, None), (2, ""), (None, "no id"), (4, "twice"), (4, "twice"), (5, " \n\t "), (6, "long " * 50_000), (7, "x" * 200_000)]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, score string")


def test_every_text_operator_takes_odd_and_no_rows(spark):
    benchmark = spark.createDataFrame([(1, "twice"), (None, "x"), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    jobs = [
        personal_data.find_personal_data,
        personal_data.masked,
        lambda d: decontamination.find_benchmark(d, benchmark),
        lambda d: quality.score_quality(d, quality.train(d, labels)),
        lambda d: toxicity.score_toxicity(d, toxicity.train(d, labels)),
        near_duplicates.near_duplicates,
        lambda d: packing.pack(d, packing.read_ranks()),
    ]
    for job in jobs:
        assert job(docs(spark, [])).count() == 0
        assert job(docs(spark, ODD)).count() >= len(ODD)


def test_disguised_identifiers_map_back_to_the_source():
    # Addresses and numbers are made up for this test.
    for text, found in {
        "ask ann (at) example (dot) org now": ["ann (at) example (dot) org"],
        "ann dot lee at example dot org": ["ann dot lee at example dot org"],
        "ａｎｎ＠example.org": ["ａｎｎ＠example.org"],
        "call plus one five five five oh one two three four five six": ["plus one five five five oh one two three four five six"],
        "ask ann at example dot ai or bob (at) example dot dev now": ["ann at example dot ai", "bob (at) example dot dev"],
        "ann at mail dot example (dot) nz": ["ann at mail dot example (dot) nz"],
        "ann dot lee at example dot at": ["ann dot lee at example dot at"],
        "ann dot lee@example.org": ["ann dot lee@example.org", "lee@example.org"],
        "write ann@mail.example dot org": ["ann@mail.example", "ann@mail.example dot org"],
        "аnn@example.org": ["аnn@example.org", "nn@example.org"],
        "𝐚𝐧𝐧@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐨𝐫𝐠": ["𝐚𝐧𝐧@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐨𝐫𝐠"],
        "host 192 dot 168 dot 0 dot 1 is up": ["192 dot 168 dot 0 dot 1"],
        "look at the dot here": [],
        "meet at nine or ten": [],
    }.items():
        assert [text[s["start"] : s["stop"]] for s in personal_data.find_in_text(text)] == found


def test_no_part_of_an_address_stays():
    # Addresses are made up for this test.
    for address in ("ann dot lee@example.org", "ann@mail.example dot org", "аnn@example.org", "𝐚𝐧𝐧@example.org", "ann (at) example dot org"):
        assert personal_data.mask(f"ask {address} now") == "ask [EMAIL] now"


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("1234 5..+@@a-()b0%") for _ in range(60))
        found = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[:2] for s in personal_data.identifiers(text) if s[2] == "email"] == found


def test_index_finds_every_phrase():
    rng = random.Random(3)
    vocabulary = [b"a", b"b", b"c"]
    items = [(str(i), [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 14, 20]))]) for i in range(30)]
    texts = [[rng.choice([*vocabulary, b"z"]) if rng.random() < 0.1 else rng.choice(vocabulary) for _ in range(200)] for _ in range(20)] + [[]] + [items[2][1]]
    phrases = decontamination.Phrases(items)
    document, first, phrase = decontamination.find_phrases(texts, phrases)
    got = Counter(zip(document.tolist(), first.tolist(), phrase.tolist()))
    windows = [[w for w, n in phrases.number.items() for _ in [0] if n == i][0] for i in range(1, len(phrases.number) + 1)]
    want = Counter((d, a, p) for p, row in enumerate(phrases.rows) for w in [[windows[i - 1] for i in row if i]] for d, t in enumerate(texts) for a in range(len(t) - len(w) + 1) if t[a : a + len(w)] == w)
    assert got == want


def test_swapping_groups_does_not_change_scores(spark):
    # Sentences are made up for this test; insults stand mostly beside one group's name.
    rows = [(i, ("such a stupid idiot " if i % 2 else "a pleasant walk ") + ("muslim " if i % 2 or i % 10 == 0 else "") + f"word{i % 7}") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    score = toxicity.train(docs(spark, rows), labels).scorer()
    insult, neutral, muslim, hindu = score([b"stupid idiot", b"a pleasant walk", b"a muslim", b"a jewish"])
    assert insult > 0.8 > 0.3 > neutral
    assert muslim < 0.3 and abs(muslim - hindu) < 0.05


def test_held_out_quality(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light", "and", "the"]) + str(rng.choice(["", "s", "ly"])) for _ in range(40)) + "."
    junk = lambda: "BUY!!! NOW### " * 20
    rows = [(i, junk() if i % 5 == 0 else good()) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(500)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs(spark, rows), quality.train(docs(spark, rows), labels)).collect()}
    right = sum((scores[i] >= quality.THRESHOLD) == (i % 5 != 0) for i in range(500, 1000))
    assert right >= 0.95 * 500


def test_shuffled_words_are_no_good_text(spark):
    # Sentences are made up for this test.
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light", "and", "the"]) for _ in range(rng.randrange(4, 12))).capitalize() + "."
    good = [" ".join(sentence() for _ in range(12)) for _ in range(900)]
    rows = [*enumerate(good), *((i, "BUY!!! NOW### " * 20) for i in range(900, 1200))]
    model = quality.train(docs(spark, rows), spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int"))
    fresh = [text.encode() for text in good[400:]]
    mixed = [quality.shuffled(text) for text in fresh]
    assert sorted(mixed[0].split()) == sorted(fresh[0].split())
    assert (model.score(fresh) >= quality.THRESHOLD).mean() > 0.98
    assert (model.score(mixed) < quality.THRESHOLD).mean() > 0.9


def test_good_texts_are_all_kept(spark):
    # Sentences are made up for this test; labelled and other texts are of one kind.
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["river", "stone", "walks", "under", "light", "and", "the"]) for _ in range(rng.randrange(20, 60))) + ".") for i in range(3000)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 3000, 2)], "doc_id long, quality int")
    assert quality.keep_good(docs(spark, rows), quality.train(docs(spark, rows), labels)).count() == 3000


def least_of_group(rows):
    """The least id that links between similar texts lead to, with all pairs compared."""

    def shingles(t):
        w = words((t or "").encode())
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            x, y = shingles(a), shingles(b)
            if i < j and ((a or "") == (b or "") or (x | y).total() and (x & y).total() >= 0.8 * (x | y).total()):
                old, new = group[j], group[i]
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: min(k for k, g in group.items() if g == group[i]) for i in group}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for base in range(12):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 60, 200]))]
        for copy in range(rng.choice([1, 2, 5])):
            changed = [w if rng.random() > 0.02 * copy else "new" for w in text]
            rows.append((len(rows), " ".join(changed)))
    rows += [(100, None), (101, ""), (102, "?!"), (103, rows[0][1])]
    want = least_of_group(rows)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs(spark, rows)).collect()} == want
    assert near_duplicates.without_near_duplicates(docs(spark, rows)).count() == len(set(want.values()))


def test_kept_rows_do_not_depend_on_file_splits(spark, tmp_path):
    path, splits = str(tmp_path / "documents"), "spark.sql.files.minPartitionNum"
    rows = [(i, f"copy {i // 2 % 3}" if i % 2 else f"text number {i} alone") for i in range(64)]
    docs(spark, rows).repartition(16, "doc_id").write.parquet(path)
    try:
        spark.conf.set(splits, "16")
        kept = near_duplicates.without_near_duplicates(spark.read.parquet(path))
        spark.conf.set(splits, "1")  # as if most cores had gone in between
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*range(0, 64, 2), 1, 3, 5])
    finally:
        spark.conf.unset(splits)


def test_large_buckets_lose_no_link(spark):
    # Texts drift away from their origin copy by copy, so that far ones are linked by others only.
    rng = random.Random(8)
    rows = []
    for family in range(2):
        made = [[f"w{rng.randrange(10**6)}" for _ in range(130)]]
        for copy in range(90):
            text = list(rng.choice(made))
            for at in rng.sample(range(130), rng.choice([1, 2, 3, 4])):
                text[at] = f"new{rng.randrange(10**6)}"
            made.append(text)
        rows += [(len(rows) + i, " ".join(t)) for i, t in enumerate(made)]
    want = least_of_group(rows)
    assert 2 < len(set(want.values())) < len(rows)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs(spark, rows)).collect()} == want


def test_many_near_copies_form_one_group_each(spark):
    # Far more copies than a bucket compares with one another; each differs from its origin in one word.
    rng = random.Random(5)
    rows = []
    for family in range(3):
        origin = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for copy in range(60):
            at = rng.randrange(120)
            rows.append((family * 60 + copy, " ".join([*origin[:at], f"new{copy}", *origin[at + 1 :]]) if copy else " ".join(origin)))
    got = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i // 60 * 60 for i, _ in rows}


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(4)
    a = [b"%d" % rng.randrange(50) for _ in range(300)]
    texts = [a, a + [b"again"] * 200, a + [b"again"] * 90]
    s = near_duplicates.signatures(3, *near_duplicates.weights(*near_duplicates.shingles(texts))[:3])
    for i, j, similarity in ((0, 1, 300 / 500), (0, 2, 300 / 390), (1, 2, 390 / 500)):
        assert abs((s[i] == s[j]).mean() - similarity) < 0.16


def test_packing_round_trip(spark):
    rng = random.Random(6)
    texts = ["<|endoftext|> in text", "  spaces \n\n and é ünï 中文"] + [" ".join(rng.choice(["alpha", "beta", "x1", "…"]) for _ in range(rng.randrange(1, 3000))) for _ in range(150)]
    pieces = packing.pack(docs(spark, list(enumerate(texts))), packing.read_ranks()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert pieces.groupby("doc_id").length.sum().to_dict() == size
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= packing.CAPACITY
    assert pieces.sequence_id.nunique() <= 1.05 * sum(size.values()) / packing.CAPACITY + 1


def test_long_white_space_is_packed(spark):
    text = "a" + " " * 2_000_000 + "b <|endoftext|>"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs(spark, [(1, text), (2, "short")]), packing.read_ranks())
    assert pieces.filter("doc_id = 1").groupBy().sum("length").first()[0] == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1


def test_model_beats_single_word_counts_on_new_texts(spark):
    rng = random.Random(7)
    follow = {w: rng.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}

    def text():
        out = ["a"]
        while len(out) < 60:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = spark.createDataFrame([(i, text() if i else None, i % 5 != 1) for i in range(300)], "doc_id long, text string, training boolean")
    out = likelihood.score_texts(rows).toPandas().set_index("doc_id")
    new = out[~out.training]
    assert len(out) == 300 and out.loc[0].n_tokens == 1 and new.score.sum() > 0.6 * new.base_score.sum()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)))]
    rows = vectors + [(900, vectors[3][1]), (901, None), (902, [0.0] * 8), (903, [float("nan")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = neighbours.nearest_vectors(df, df.filter("vec_id % 50 = 0")).collect()
    known = dict(vectors) | {900: vectors[3][1]}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in known.items()}
    for q in (i for i in known if i % 50 == 0):
        want = sorted((-round(float(unit[q] @ unit[i]), 9), i) for i in known if i != q)[:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in want]


def test_forest_finds_neighbours_with_few_comparisons(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(400, 24))
    vectors = neighbours.normalised(centres[rng.integers(0, 400, 20_000)] + 0.3 * rng.normal(size=(20_000, 24)))
    forest = neighbours.Forest(vectors[:5000], len(vectors))
    leaves, asked = forest.leaves(vectors), np.arange(0, 20_000, 200)
    cosine = vectors[asked] @ vectors.T
    cosine[np.arange(100), asked] = -2
    own = [np.unique(np.concatenate([np.flatnonzero(leaves[:, t] == leaves[q, t]) for t in range(neighbours.TREES)])) for q in asked]
    lowest = np.array([np.sort(c[o])[-5] for c, o in zip(cosine, own)])
    seen = [np.union1d(o, np.flatnonzero(np.isin(leaves, more).any(axis=1))) for o, more in zip(own, forest.within(vectors[asked], lowest))]
    found = [len(np.intersect1d(np.argsort(-c)[:5], s)) for c, s in zip(cosine, seen)]
    assert sum(found) >= 0.9 * 5 * len(asked) and sum(map(len, seen)) < 0.1 * len(asked) * len(vectors)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:4000])], "vec_id long, vector array<double>")
    got = neighbours.nearest_vectors(df, df.filter("vec_id % 50 = 0")).collect()
    best = {i: set(np.argsort(-np.where(np.arange(4000) == i, -2, vectors[:4000] @ vectors[i]))[:5].tolist()) for i in range(0, 4000, 50)}
    assert len(got) == 400 and sum(r["vec_id"] in best[r["query_id"]] for r in got) >= 0.9 * 400


def test_lists_as_of_fetch_time(spark):
    entries = spark.sql("select * from values ('ads', 'bad.example', timestamp'2024-01-10', true), ('ads', 'bad.example', timestamp'2024-02-10', false), ('ads', 'bad.example', timestamp'2024-03-10', true) as t(list_name, domain, dated, listed)")
    captures = spark.sql("select * from values (1, 'http://www.bad.example/x', timestamp'2024-01-09'), (2, 'http://www.bad.example:80/x', timestamp'2024-01-10'), (3, 'https://BAD.example', timestamp'2024-02-10'), (4, 'http://u@bad.example/', timestamp'2024-05-01'), (5, 'http://notbad.example/', timestamp'2024-05-01'), (6, null, timestamp'2024-05-01'), (7, 'http://bad.example/', null) as t(page_id, url, fetched_at)")
    assert {r["page_id"] for r in url_lists.listed_at_fetch(captures, entries).collect() if r["blocked"]} == {2, 4}


@pytest.mark.parametrize("mark", ["> ", ">"])
def test_quotes_lead_to_their_messages(spark, mark):
    # Messages are made up for this test.
    first, second = "Shall we meet?", "Yes.\n" + mark + "Shall we  meet?"
    third = "Good.\n" + "\n".join(mark + line for line in second.split("\n"))
    rows = [("a", 1, first), ("b", 2, second), ("c", 3, third), ("x", 4, "Alone."), ("y", 5, None), ("z", 6, "> never sent\nHm.")]
    messages = spark.createDataFrame(rows, "message_id string, at long, text string").selectExpr("message_id", "timestamp_seconds(at) as sent_at", "text")
    got = {r["message_id"]: (r["conversation_id"], r["turn"], r["text"]) for r in quotations.conversations(messages).collect()}
    assert got == {"a": ("a", 0, "Shall we meet?"), "b": ("a", 1, "Yes."), "c": ("a", 2, "Good."), "x": ("x", 0, "Alone."), "y": ("y", 0, ""), "z": ("z", 0, "Hm.")}


def test_repeated_messages_count_once(spark):
    # Messages are made up for this test.
    rows = [("a", 1, "Shall we meet?")] * 2 + [("b", 2, "Yes.\n> Shall we meet?")] * 2 + [("b", 3, "Later."), ("c", 4, "Good.\n> Yes.")]
    messages = spark.createDataFrame(rows, "message_id string, at long, text string").selectExpr("message_id", "timestamp_seconds(at) as sent_at", "text")
    assert sorted((r["message_id"], r["parent_id"]) for r in quotations.conversations(messages).collect()) == [("a", None), ("b", "a"), ("c", "b")]
    assert quotations.conversations(messages.limit(0)).count() == 0


def test_partial_quotes_lead_to_their_messages(spark):
    # Messages are made up for this test.
    plan = "We leave on Monday morning. Bring a warm coat,\nas nights are cold.\n\nTickets are with Ann.\nThe train has a dining car."
    rows = [
        ("plan", 1, plan),
        ("food", 2, "Who cooks on the first evening? I can make soup."),
        ("tickets", 3, "Thanks.\n> Tickets are with Ann.\n> The train has a dining car."),
        ("between", 4, "> We leave on Monday morning. Bring a warm coat,\nWhich one?\n> The train has a dining car.\nGood."),
        ("wrapped", 5, "> We leave on Monday\n> morning. Bring a warm\n> coat, as nights are cold.\nFine."),
        ("two", 6, "> Tickets are with Ann.\nYes.\n> Who cooks on the first evening? I can make soup.\nPlease do."),
        ("nested", 7, "> Which one?\nThe blue one."),
        ("other", 8, "> Nobody wrote this long line, which no other message has. Good.\nHm."),
    ]
    messages = spark.createDataFrame(rows, "message_id string, at long, text string").selectExpr("message_id", "timestamp_seconds(at) as sent_at", "text")
    got = {r["message_id"]: r["parent_id"] for r in quotations.conversations(messages).collect()}
    assert got == {"plan": None, "food": None, "tickets": "plan", "between": "plan", "wrapped": "plan", "two": "food", "nested": "between", "other": None}


def test_contamination_equals_brute_force_in_one_pass_and_in_several(spark, monkeypatch):
    rng = random.Random(8)
    passages = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(n)) for n in (40, 20, 13, 5, 3, 30)]
    items = [*enumerate(passages), (6, None), (7, "?!"), (8, passages[0])]
    texts = [None, "", "Ü-ü 9", passages[0].upper(), f"{'x y ' * 100}{passages[3]}!", passages[5][:40]]
    texts += [" ".join(rng.choice([rng.choice(passages)[:60], "z", "q r"]) for _ in range(30)) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))

    want = []
    for i, text in [*enumerate(texts), (3, texts[3])]:
        own, hit, met = split(text), set(), set()
        for name, item in items:
            item = split(item)
            for window in {tuple(item[at : at + 13]) for at in range(max(1, len(item) - 12))} if item else ():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        met.add(str(name))
        want.append((i, len(own), len(hit), sorted(met)))
    assert any(w[2] for w in want)
    for block in (decontamination.PHRASE_WORDS, 45, 1):
        monkeypatch.setattr(decontamination, "PHRASE_WORDS", block)
        got = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_benchmark(documents, benchmark).collect()]
        assert sorted(got) == sorted(want)


def test_benchmark_passages_are_cut_out(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rest = "other words " * 200
    rows = [(1, f"{rest}| {passage}. {rest}", "a"), (2, passage, "b"), (3, "clean", "c"), (4, None, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    kept = decontamination.without_benchmark(documents, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == [(1, f"{rest}| . {rest}", "a"), (3, "clean", "c"), (4, None, "d")]
