"""Filter a large table by a set of keys, dropping most non-matching rows before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import quoted
from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**19


class KeyFilter:
    """Semi-join filter built from the distinct values of the `key` column of `rows`.

    A broadcast bitmap (a single-hash Bloom filter) drops most non-matching rows map-side, and an
    exact join removes the false positives. With tens of millions of keys the bitmap saturates, and
    the join does most of the filtering.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._keys = materialize(rows.select(quoted(key)).distinct())
        word_index, bit_mask = self._place()
        bitmap = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        self._bitmap = materialize(bitmap)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` with a matching key. The key column must have the same name and type."""
        word_index, bit_mask = self._place()
        is_set = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(bit_mask) != 0
        )
        candidates = rows.join(F.broadcast(self._bitmap), is_set, "left_semi")
        return lookup(candidates, self._keys, self._key, "left_semi")

    def _place(self) -> tuple[Column, Column]:
        """Return the key's word index in the bitmap and its bit mask within that word."""
        key_hash = F.xxhash64(quoted(self._key))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS), bit_mask
