"""Languages told by compression: made-up languages, held-out documents and odd texts."""

import random

from authtally.llm import languages

#: Made-up languages for this test, each with its own syllables.
SYLLABLES = {"xa": "ka lo mi tu ren", "xb": "schu ber ich ung ein", "xc": "ção que os ar ão"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(words))


def made_up(spark, rows, seed=3):
    rng = random.Random(seed)
    return spark.createDataFrame([(i, sentence(rng, lang, 30), lang) for i in range(rows) for lang in [list(SYLLABLES)[i % 3]]], "doc_id long, text string, lang string")


def test_new_texts_and_odd_ones(spark):
    learned = languages.learn(made_up(spark, 300))
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, words), lang) for i in range(200) for lang in [rng.choice(list(SYLLABLES))] for words in [rng.choice([8, 40, 3000])]]
    odd = [(500, None), (501, ""), (502, "12 !? 34"), (503, "— 😀 …"), (504, "z" * 300_000), (505, "中文"), (505, "中文"), (None, "kalo")]
    df = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(i, t, 1) for i, t in odd], "doc_id long, text string, score int")
    told = languages.tell_languages(df, learned).collect()
    assert len(told) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in told)
    found = {r["doc_id"]: r for r in told}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert all((found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) == ("und", 0.0, True) for i in (500, 501, 502, 503))
    assert all(found[i]["lang_pred"] in SYLLABLES for i in (504, 505, None))


def test_texts_of_no_known_language_are_rejected(spark):
    tell = languages.Languages(languages.learn(made_up(spark, 300))).tell
    rng = random.Random(5)
    foreign = ["".join(rng.choices("wxyzvjq ", k=400)).encode() for _ in range(50)]
    assert sum(tell(t)[2] for t in foreign) >= 45
    assert sum(tell(sentence(rng, "xb", 60).encode())[2] for _ in range(50)) == 0


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, None, "xa"), (2, "text", None)], "doc_id long, text string, lang string")
    assert languages.learn(none) == {}
    assert [tuple(r) for r in languages.tell_languages(none.filter("doc_id = 2"), {}).collect()] == [(2, "und", 0.0, True)]
    assert languages.tell_languages(none.limit(0), languages.learn(made_up(spark, 30))).count() == 0


def test_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    told = languages.document_languages(spark, sf001).filter("held_out").join(documents, "doc_id")
    assert told.filter("lang_pred = lang").count() >= 0.95 * told.count() > 0
