"""Rearranged texts against a version that walks unit by unit, and back to their originals."""

import hashlib
import re

from authtally.llm import infilling

TEXTS = [None, "", "one", "a b", "Ünï cödé 中文 and\nlines\r\n", "with <S> inside", "<P", "P><S", "ends <", "\x00 null", "word " * 30_000, "x" * 100_000, "😀😀", "a b", "a b"]


def plain_version(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), one unit after the other."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_the_plain_version_and_can_be_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], 7) for i in range(300)] + [(None, "no id", 7), (3, "a b", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int")
    made = infilling.infilling_texts(df).withColumn("again", infilling.restored()).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted(((r["doc_id"], r["again"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in made), key=key)
    assert got == sorted(((i, t or "", *plain_version(i, t)) for i, t, _ in rows), key=key)
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_bytes_that_are_no_text_are_kept(spark):
    df = spark.range(40).selectExpr("id as doc_id", "cast(unhex('41FF4220C3') as string) as text")
    made = infilling.infilling_texts(df).withColumn("again", infilling.restored())
    assert made.filter("hex(cast(again as binary)) = '41FF4220C3' and n = 5").count() == 40


def test_no_texts(spark):
    assert infilling.infilling_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_of_given_tables(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = infilling.document_infilling(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        *want, output = plain_version(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r)[1:] == (*want, sha(output), sha(texts[r["doc_id"]] or ""))
