"""Steps that several operators share: reading tables, cutting lineage, packing rows."""

from __future__ import annotations

import uuid

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.config import checkpoint_root, ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


class WordHashes(dict):
    """Hashes of words, kept for the next time they occur."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session."""
    ship_package(spark)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs one read and not a rerun
    of everything before it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/step-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """All columns as one struct ``row``, so that no working column can clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The packed ``columns`` again; ``new`` replaces those of the same name and adds the others."""
    kept = [new.pop(c, F.col("row")[c]).alias(c) for c in columns]
    return df.select(*kept, *[value.alias(name) for name, value in new.items()])


def remainder(id_column: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; null ids count as empty text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % divisor
