"""The language of a text, told by how well each language's usual words compress it.

A compressor that was shown a language's frequent words and word pairs beforehand writes a text of
that language in fewer bytes. Each text is encoded once for every language; the smallest result wins,
and a narrow win is marked as rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.texts import LOWER_ASCII, fold, in_parts, map_texts, table, utf8

UNKNOWN = "und"
#: Documents of each language, about, whose words fill its dictionary.
SAMPLE = 600
#: Size of a dictionary in bytes.
DICTIONARY = 30_000
#: Texts are encoded in pieces of so many bytes, so that the dictionary counts as much at the end of a long text as at its start.
PIECE = 4096
#: A text is rejected if the second smallest result is larger by less than this share.
MARGIN = 0.02

#: As LOWER_ASCII, with every ASCII byte that is no letter turned into a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in LOWER_ASCII)
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode(errors="ignore")))


def plain(text: bytes) -> bytes:
    """The lower-cased words of a text with one space between them."""
    return b" ".join(text.translate(LETTERS_ONLY).split())


def phrases(text: bytes) -> set[bytes]:
    """The words and pairs of neighbouring words of a text."""
    found = plain(text).split()
    return {*found, *map(b" ".join, zip(found, found[1:]))}


class Languages:
    """Encoders that know one language each, from its frequent phrases; the language with most documents comes first."""

    def __init__(self, dictionaries: dict[str, bytes]):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=15, search_log=1, min_match=3, target_length=48,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False,
        )
        self.encoders = {
            language: zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for language, content in dictionaries.items()
        }

    def sizes(self, text: bytes) -> dict[str, int]:
        """The bytes that each language's encoder needs for a text."""
        words = plain(text)
        pieces = [words[at : at + PIECE] for at in range(0, len(words), PIECE)]
        return {language: sum(len(e.compress(p)) for p in pieces) for language, e in self.encoders.items()}

    def tell(self, text: bytes, margin: float = MARGIN) -> tuple[str, float, bool]:
        """(language, score, rejected). Of equal results the first language's counts.

        The score takes each byte more than the smallest result as half the likelihood.
        """
        if not self.encoders or not has_letter(text):
            return UNKNOWN, 0.0, True
        sizes = self.sizes(text)
        best = min(sizes, key=sizes.get)
        others = [size - sizes[best] for language, size in sizes.items() if language != best]
        return best, 1 / (1 + sum(2.0 ** -min(more, 1000) for more in others)), min(others, default=sizes[best]) < margin * sizes[best]


def learn(labelled: DataFrame, sample: int = SAMPLE, size: int = DICTIONARY) -> dict[str, bytes]:
    """A dictionary for each value of `lang` in `labelled` (doc_id, text, lang), from about `sample` of its documents.

    Each holds the phrases that most of the sampled documents have, the commonest last, where an
    encoder reaches them cheapest. Rows without text or language are left out and copies count once.
    Every task holds all dictionaries, so `lang` should name languages, not free text.
    """
    known = labelled.filter("text is not null and lang is not null").select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    documents = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not documents:
        return {}
    shares = known.sparkSession.createDataFrame([(lang, sample / n) for lang, n in documents.items()], "lang string, share double")
    # The hash of a document's id, spread evenly from 0 to 1.
    chosen = known.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            found: dict[str, Counter] = {}
            for text, lang in zip(utf8(part), part.column("lang").to_pylist()):
                found.setdefault(lang, Counter()).update(phrases(text))
            rows = [(lang, phrase, n) for lang, counts in found.items() for phrase, n in counts.items()]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), pa.int64()))], names=["lang", "phrase", "n"])

    counts = chosen.select("lang", "text").distinct().mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    order = "over (partition by lang order by n desc, phrase rows unbounded preceding)"
    kept = counts.selectExpr("*", f"sum(length(phrase) + 1) {order} as filled").filter(F.col("filled") <= size)
    found = {lang: [] for lang in sorted(documents, key=lambda lang: (-documents[lang], lang))}
    for row in kept.orderBy("lang", F.desc("filled")).collect():  # at most `size` bytes for each language
        found[row["lang"]].append(bytes(row["phrase"]))
    return {lang: b" ".join(phrases) + b" " for lang, phrases in found.items()}


def tell_languages(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, rejected): one row per row of `documents`.

    Null texts and those without a letter are `und`, with score 0, and so are all texts where no
    language was learned. `rejected` marks them and narrow wins.
    """
    made: list[Languages] = []

    def tell(texts: list[bytes]) -> dict[str, list]:
        if not made:
            made.append(Languages(dictionaries))
        found = [made[0].tell(text, margin) for text in texts]
        return dict(zip(("lang_pred", "score", "rejected"), map(list, zip(*found)) if found else ([], [], [])))

    return map_texts(documents, {"lang_pred": "string", "score": "double", "rejected": "boolean"}, tell)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the `lang` of three folds in four."""
    documents = table(spark, base, "documents")
    dictionaries = learn(documents.filter(fold("doc_id", 4) != 2))
    told = tell_languages(documents, dictionaries)
    return told.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
