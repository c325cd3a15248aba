"""A blocked Bloom filter of URLs, stored as a table so that it scales beyond a single machine.

Each URL sets eight bits in one 256-bit block, and each block is a row. Building is an aggregation and probing is a join
on the block index. At 20 URLs per block, the filter uses 2 bytes per URL and has a false positive rate below 1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URLS_PER_BLOCK = 20
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def _with_block_and_bits(urls: DataFrame, num_blocks: int) -> DataFrame:
    return urls.withColumns(
        {
            "block": F.pmod(F.xxhash64("url"), F.lit(num_blocks)),
            "bits": F.xxhash64(F.lit(1), "url"),
        }
    )


def _bit_mask(word_index: int) -> Column:
    """Return the mask of the two bits a URL sets in one word, each selected by six bits of its hash."""
    first, second = (
        f"shiftleft(1L, int(shiftright(bits, {12 * word_index + offset}) & 63))"
        for offset in (0, 6)
    )
    return F.expr(f"{first} | {second}")


def build_bloom_filter(urls: DataFrame) -> DataFrame:
    """Build the filter for a URL table: one row per non-empty ``block``, with the total block count in ``blocks``."""
    num_blocks = urls.count() // URLS_PER_BLOCK + 1
    hashed_urls = _with_block_and_bits(
        urls.filter(F.col("url").isNotNull()), num_blocks
    )
    words = [
        F.bit_or(_bit_mask(word_index)).alias(word)
        for word_index, word in enumerate(WORD_COLUMNS)
    ]
    return (
        hashed_urls.groupBy("block")
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(links: DataFrame, stored_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` to distinct links. False means the ``url`` is definitely not in the URL table."""
    first_row = stored_filter.select("blocks").first()
    probes = _with_block_and_bits(links, first_row.blocks if first_row else 1).join(
        stored_filter, "block", "left"
    )
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(_bit_mask(i)) == _bit_mask(i)
            for i, word in enumerate(WORD_COLUMNS)
        ),
    )
    return probes.select(
        *links.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known")
    )
