"""Texts rearranged for fill-in-the-middle training.

A model that reads a text's beginning and end and then writes the middle learns to fill gaps. Each
text is cut at two random places between its units, and the three parts are put in the order in
which the model shall see them, each behind its mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.texts import in_parts, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged, and how many of these start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1

#: A whole text as repetitions of one unit: a run of letters, or any other character. The group keeps
#: every repetition, so one match gives the number of units and the place where each ends.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def cut_places(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of units n, and where the smaller and the larger of `first` and `second` modulo n + 1 units end."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, ends[low - 1] if low else 0, ends[high - 1] if high else 0


def rearrange(text: str, draws: tuple[int, int, int, int], rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """(n, form, prefix_chars, middle_chars, output) of one text and its four random numbers.

    Form is `psm` or `spm`, the order of the parts, or `plain`: an unchanged text. Texts that hold a
    mark stay plain, for their parts could not be told apart.
    """
    n, low, high = cut_places(text, *draws[:2])
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or draws[2] % 100 >= rearranged:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilling_texts(documents: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text): one row per row of `documents`.

    The cuts depend on `seed` and doc_id alone, so equal rows give equal results and a rerun repeats
    them. A null text is an empty one, and stays plain; a null doc_id counts as an id without digits.
    Bytes that are not UTF-8 are kept and count as one character each.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            rows = []
            for text, digits in zip(part.column("text").to_pylist(), part.column("draws").to_pylist()):
                draws = tuple(int(digits[at : at + 8], 16) for at in (0, 8, 16, 24))
                *row, output = rearrange((text or b"").decode(errors="surrogateescape"), draws, rearranged, suffix_first)
                rows.append((*row, output.encode(errors="surrogateescape")))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns, kinds)], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    texts = documents.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"), draws.alias("draws"))
    made = texts.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text binary")
    return made.withColumn("text", F.col("text").cast("string"))


def restored(text: str = "text", form: str = "form") -> Column:
    """The original of a rearranged text, put together again from its marked parts."""
    whole = F.col(text)
    middle = F.substring_index(whole, MIDDLE, -1)
    rest = F.substring_index(whole, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(rest, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(rest, SUFFIX, -1))
    spm = F.concat(F.substring_index(rest, PREFIX, -1), middle, F.substring_index(F.substring_index(rest, PREFIX, 1), SUFFIX, -1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(whole)


def document_infilling(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    made = infilling_texts(table(spark, base, "documents"))
    digests = (F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("text"), "output_sha256"), (restored(), "restored_sha256")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
