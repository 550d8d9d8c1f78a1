"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachtally.operators.skew import hot_key_hashes, num_shuffle_partitions

# At this length and above, materializing every deletion variant costs more than a running hash.
LONG_TEXT = 100
# Small enough for one task to aggregate in memory.
DELETIONS_PER_TASK = 250_000


def deletions(table: DataFrame, text: str, scope: Sequence[str] = ()) -> DataFrame:
    """Generate rows for each original string and its single-code-point deletion variants.

    `remainder` is a hash of the variant and the `scope` columns, and replaces the `text` and
    `scope` columns. Deleting any 1-based position from `first_gap` to `last_gap` produces the
    variant; both are 0 for the original string. Strings within edit distance 1 share a remainder.
    """
    # Short and long strings are hashed differently. Strings of exactly LONG_TEXT characters are
    # hashed both ways so that they can match both shorter and longer strings.
    short_df = _explicit_deletions(table.filter(F.length(text) <= LONG_TEXT), text)
    long_df = _hashed_deletions(table.filter(F.length(text) >= LONG_TEXT), text)
    columns = _deletion_columns(table, text, scope)
    return short_df.select(columns).union(long_df.select(columns))


def blocked_deletions(
    table: DataFrame, text: str, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return all rows of `deletions`, with some duplicates, as blocked and unblocked DataFrames.

    A deletion leaves one half of a string unchanged, so prefixes and suffixes serve as blocking
    keys. Each string is shuffled to at most four blocks before its variants are generated.

    The first DataFrame keeps the text column and is partitioned by an added `block` column, so
    grouping by keys that include `block` needs no further shuffle. Rows with the same remainder
    and gap share a block, and an original string appears in every block that can contain its
    remainder. The second DataFrame holds the long strings and all rows of blocks that are too
    large for one task. `table` is scanned several times.
    """
    value = F.col(text)
    length = F.length(text)
    gap = F.col("first_gap")
    half_length = F.col("_half")
    is_prefix = F.col("_at_start")
    original_half, variant_half = (
        (size / 2).cast("int") for size in (length, length - 1)
    )
    affix = F.when(is_prefix, F.left(value, half_length)).otherwise(
        F.right(value, half_length)
    )
    short_df = table.filter(length <= LONG_TEXT)
    blocks_df = (
        short_df.withColumn("_half", F.explode(F.sequence(variant_half, original_half)))
        .withColumn("_at_start", F.explode(F.lit([True, False])))
        .withColumn("block", F.hash(*scope, is_prefix, affix))
    )
    in_block = F.when(gap == 0, half_length == original_half).otherwise(
        (half_length == variant_half) & ((gap > half_length) == is_prefix)
    )

    weights_df = blocks_df.select("block", (half_length + 1).alias("deletions"))
    hot_block_hashes = hot_key_hashes(
        weights_df, ["block"], "deletions", DELETIONS_PER_TASK
    )
    is_hot = F.xxhash64("block").isin(hot_block_hashes)
    (total_chars,) = short_df.agg(F.zeroifnull(F.sum(length))).first()
    # AQE sizes partitions by their input and does not account for the rows added by explode.
    num_partitions = max(
        num_shuffle_partitions(table), total_chars // DELETIONS_PER_TASK
    )
    parts = blocks_df.filter(~is_hot).repartition(
        num_partitions, "block"
    ), blocks_df.filter(is_hot)
    blocked_df, hot_df = (
        _explicit_deletions(part, text).filter(in_block) for part in parts
    )
    columns = _deletion_columns(table, text, scope)
    long_df = deletions(table.filter(length >= LONG_TEXT), text, scope)
    return blocked_df.select(*columns, text, "block"), hot_df.select(columns).union(
        long_df
    )


def _deletion_columns(
    table: DataFrame, text: str, scope: Sequence[str]
) -> list[Column | str]:
    other_cols = [name for name in table.columns if name not in (text, *scope)]
    return [
        *other_cols,
        "first_gap",
        "last_gap",
        F.xxhash64(*scope, "left_over").alias("remainder"),
    ]


def _explicit_deletions(table: DataFrame, text: str) -> DataFrame:
    value, gap = F.col(text), F.col("gap")
    variant = F.concat(F.left(value, gap - 1), F.substr(value, gap + 1))
    exploded_df = table.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(value)))
    )
    return exploded_df.withColumns(
        {"first_gap": gap, "last_gap": gap, "left_over": variant}
    )


def _hashed_deletions(table: DataFrame, text: str) -> DataFrame:
    """Hash each deletion variant as the XOR of its (position, character) hashes.

    A deletion leaves earlier characters in place and shifts later ones left by one, so a prefix
    XOR and a suffix XOR yield every hash. A null sentinel is appended; deleting it yields the
    original string. A run of identical characters produces one row, regardless of its length.
    """
    padded_chars = F.array_append(F.split(text, ""), F.lit(None).cast("string"))
    chars_df = (
        table.distinct()
        .withColumns({"places": padded_chars, text: F.xxhash64(text)})
        .select(*table.columns, F.posexplode("places").alias("place", "character"))
    )
    position = F.col("place")
    is_char = F.isnotnull("character")

    def running_xor(order: Column, new_position: Column) -> Column:
        window = Window.partitionBy(*table.columns).orderBy(order)
        xor_hash = F.bit_xor(F.when(is_char, F.xxhash64(new_position, "character")))
        return xor_hash.over(window.rowsBetween(Window.unboundedPreceding, -1))

    variant_hash = F.zeroifnull("before").bitwiseXOR(F.zeroifnull("after"))
    gap = F.when(is_char, position + 1).otherwise(0)
    return (
        chars_df.withColumn("before", running_xor(position.asc(), position))
        .withColumn("after", running_xor(position.desc(), position - 1))
        .groupBy(*table.columns, variant_hash.alias("left_over"))
        .agg(F.min(gap).alias("first_gap"), F.max(gap).alias("last_gap"))
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return distinct `(left_key, right_key)` candidates for a match within edit distance 1.

    Both inputs need `key`, `text` and the `scope` columns, which must be equal within a pair. If
    both are the same DataFrame, it is shuffled only once.

    Two different strings are one edit apart if and only if deleting the same position from both,
    or one position from one, makes them equal. There are therefore no false negatives, and the
    cost scales with the output size. False positives come only from hash collisions and can be
    filtered out with `edit_distance`.
    """
    left_variants, right_variants = (
        deletions(table, "text", scope).alias(side)
        for table, side in ((left, "l"), (right, "r"))
    )
    gaps_overlap = F.greatest("l.first_gap", "r.first_gap") <= F.least(
        "l.last_gap", "r.last_gap"
    )
    either_is_original = F.least("l.first_gap", "r.first_gap") == 0
    # Force a sort-merge join: Spark estimates explode output at its input size and may broadcast.
    return (
        left_variants.join(right_variants.hint("merge"), "remainder")
        .filter(gaps_overlap | either_is_original)
        .select(F.col("l.key").alias("left_key"), F.col("r.key").alias("right_key"))
        .distinct()
    )


def edit_distance(one: Column, other: Column) -> Column:
    """Return 0 for equal strings, 1 for one inserted, deleted or replaced code point, else null.

    A single edit must be at the first mismatch, so only the suffixes after it are compared.
    `levenshtein` would take quadratic time on long strings, even with a threshold.
    """
    char_matches = F.zip_with(
        F.split(one, ""), F.split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = F.array_position(char_matches, False).cast("int")

    def suffix(text: Column, other_text: Column) -> Column:
        return F.substr(
            text, first_mismatch + (F.length(text) >= F.length(other_text)).cast("int")
        )

    return F.when(one == other, 0).when(suffix(one, other) == suffix(other, one), 1)
