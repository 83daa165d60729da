"""Row keys for a documents table, and semi and anti joins that minimize shuffled text.

Key sets too large to broadcast are first reduced to a Bloom filter of bounded size. Only rows
that pass the filter take part in the exact join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.operators.skew import fits_broadcast

# Each key sets four bits of one 64-bit cell. Six keys per cell give a 2% false positive rate.
_BITS_PER_KEY = 4
_KEYS_PER_CELL = 6
# About 100 MB when broadcast. If more cells are needed, skip the filter and join all rows.
_MOST_CELLS = 1 << 22


def row_key(docs: DataFrame, *extra_columns: str) -> Column:
    """Build a compact ``key`` identifying rows by ``doc_id``, ``text`` and ``extra_columns``.

    Unlike the id alone, it is never null and distinguishes different texts with the same id.
    """
    content_hash = F.xxhash64(docs["text"], *[docs[name] for name in extra_columns])
    return F.struct(
        docs["doc_id"].alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def anti_join_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in ``excluded_keys``, a materialized one-column table."""
    candidates, unmatched = _split_by_bloom_filter(docs, key, excluded_keys)
    return unmatched.union(
        candidates.join(excluded_keys, key == excluded_keys[0], "left_anti")
    )


def semi_join_keys(docs: DataFrame, key: Column, included_keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in ``included_keys``, a materialized one-column table."""
    candidates, _ = _split_by_bloom_filter(docs, key, included_keys)
    return candidates.join(included_keys, key == included_keys[0], "left_semi")


def _split_by_bloom_filter(
    docs: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``key`` may be in ``keys`` and definite non-matches."""
    if (
        fits_broadcast(keys)
        or (n_cells := keys.count() // _KEYS_PER_CELL + 1) > _MOST_CELLS
    ):
        return docs, docs.filter(F.lit(False))
    cell, mask = _bloom_cell_and_mask(keys[0], n_cells)
    bloom = F.broadcast(
        keys.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    )
    cell, mask = _bloom_cell_and_mask(key.cast(keys.schema[0].dataType), n_cells)
    may_match = (bloom["cell"] == cell) & (bloom["bits"].bitwiseAND(mask) == mask)
    return docs.join(bloom, may_match, "left_semi"), docs.join(
        bloom, may_match, "left_anti"
    )


def _bloom_cell_and_mask(key: Column, n_cells: int) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [F.call_function("shiftleft", one, position) for position in positions]
    cell = F.pmod(F.shiftright(hashed, 6 * _BITS_PER_KEY), F.lit(n_cells))
    return cell, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
