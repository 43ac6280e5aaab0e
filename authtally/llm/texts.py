"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As LOWER_ASCII, with every ASCII byte that is neither a letter nor a digit turned into a space.
WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(WORDS_ONLY).split()


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text", texts: int = 1000, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of at most `texts` texts and about `size` bytes, so that long texts do not pile up in memory."""
    for batch in batches:
        start = held = 0
        for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if i > start and (i - start == texts or held + (length or 0) > size):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += length or 0
        yield batch.slice(start)


def map_texts(docs: DataFrame, columns: dict[str, str], make: Callable[[list[bytes]], dict[str, object]], text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, then the columns that `make` returns for a batch of texts.

    Only the key and the text are read, so other columns never clash with the result's.
    """
    schema = ", ".join([f"`{key}` {docs.schema[key].dataType.simpleString()}", *(f"`{n}` {t}" for n, t in columns.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(utf8(batch, text))
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(made[n]) for n in columns)], names=[key, *columns])

    return docs.select(F.col(key), F.col(text).cast("string").alias(text)).mapInArrow(run, schema)


def fold(key: str, parts: int):
    """Which of `parts` folds a row belongs to: CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label, weight): at most `per_class` labelled documents of each class.

    Rows are chosen by a hash of their id, so a rerun chooses the same ones. `weight` restores the
    class balance of all labels. Labels other than 0 and 1 and labels without a document are left out.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value, size in sorted(sizes.items()):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.withColumn("weight", F.lit(size / min(size, per_class)))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = known.withColumn("weight", F.lit(1.0))
    # At most 2 * per_class rows of three numbers: small whatever the corpus holds.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "weight")
