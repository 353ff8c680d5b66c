"""Finding short benchmark items inside long documents, by size-partitioned MinHash containment.

An item that a long document contains whole still has a tiny Jaccard similarity with it, so no one
signature length suits all pairs. Documents are partitioned by size instead, at powers of two, and
each item meets each partition at the length that the two sizes call for. See Zhu, Nargesian, Pu and
Miller, "LSH Ensemble" (2016).

Signatures use one permutation (Li, Owen and Zhang, 2012): the leading bits of a shingle's hash pick
a bin, and each bin keeps its minimum. A minimum stays one when bins are halved, so each value is
listed once, with the number of bits from which on it is in the signature. Wording that many items
share is left out of the index, since it would make a candidate of every pair. Pairs that agree in
enough bins are verified on all their shingles. All of it runs on built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from epitally.functions.constants import typed_literal
from epitally.llm.frames import (
    bind,
    broadcast_if_small,
    join_lookup,
    checkpoint_rows,
    text_or_empty,
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
_HASH_BITS = 64
_MAX_EXTRA_BITS = 30
# A shingle that more items than this have is taken for part of a template.
_RARE_ITEMS = 2
_INDEX_ROW_BYTES = 64
_KEY_ROW_BYTES = 48


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """The documents that hold at least ``threshold`` of the distinct shingles of a benchmark item.

    ``items`` has ``item_id`` and ``text``. There is one row per document and item: ``doc_id``,
    ``text_hash``, ``item_id``, ``n_shared``, ``n_item_shingles`` and ``containment``. Every row is
    exact, and signatures are long enough to miss a pair at the threshold with about ``miss_rate``.

    Words are runs of letters and digits in lower case. An item with fewer words than a shingle is
    found wherever a document has those words in a row. Null and wordless texts match nothing. Rows
    equal in id and text count once; null ids are reported as they are.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "A shingle needs a word, and both rates must lie between 0 and 1"
        )
    items = checkpoint_rows(
        items.select("item_id", "text")
        .distinct()
        .select("item_id", _extract_words(text_or_empty("text")).alias("words"))
        .filter("size(words) > 0")
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .withColumn("shingles", _build_shingles(col("words"), col("width"), _spell))
        .withColumn("needed", expr(f"int(ceil(size(shingles) * {threshold:.9f}BD))"))
        .withColumn("item", monotonically_increasing_id())
        .drop("words")
    )
    index = checkpoint_rows(_index(items, _LengthPartitions(threshold, miss_rate)))
    longest = dict(index.groupBy("width").agg(F.max("extra_bits")).collect()) or {1: 0}

    def signatures(words: Column) -> Column:
        hashes = {
            width: _build_shingles(words, lit(width), _hash_words) for width in longest
        }
        return concat(
            *[
                _minhash_signature(hashes[width], bits)
                for width, bits in longest.items()
            ]
        )

    texts = docs.select(
        _key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    values = texts.select("key", inline(bind(_extract_words(col("text")), signatures)))
    equal = values.join(broadcast_if_small(index, _INDEX_ROW_BYTES), "minimum")
    bits = greatest(_distinguishing_prefix_bits(col("change")), col("bits"))
    agreeing = equal.filter(bits <= _bin_bits(col("extra_bits"), col("partition")))
    counted = agreeing.groupBy("key", "item", "min_bins").count()
    candidates = checkpoint_rows(
        counted.filter("count >= min_bins").select("key", "item")
    )
    return _verified(candidates, texts, items)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **settings: float,
) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_contamination` finds no item."""
    found = find_contamination(
        docs, items, id_col=id_col, text_col=text_col, **settings
    )
    keys = checkpoint_rows(
        found.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    return join_lookup(
        docs, _key(id_col, text_col), broadcast_if_small(keys, _KEY_ROW_BYTES), "anti"
    )


@dataclass(frozen=True)
class _LengthPartitions:
    """Partition ``p`` has documents of up to ``2**p`` shingles, in ``2**(p + extra_bits)`` bins."""

    threshold: float
    miss_rate: float

    def survival(self, extra_bits: int) -> float:
        """The chance that a shingle shared with an item is the minimum of its bin in both."""
        # The item's own shingles make the union up to 1 / threshold times the document.
        per_bin = 2.0**-extra_bits / self.threshold
        return -math.expm1(-per_bin) / per_bin

    def shortest(self, overlap: Column) -> Column:
        """The fewest ``extra_bits`` at which an overlap shows, and the ``min_bins`` it shows in."""
        lengths = range(-_MAX_EXTRA_BITS, _MAX_EXTRA_BITS + 1)
        chances = typed_literal(list(map(self.survival, lengths)), "array<double>")
        too_short = F.filter(
            chances, lambda chance: F.pow(1 - chance, overlap) > self.miss_rate
        )
        choice = least(F.size(too_short), lit(len(lengths) - 1))
        # Hoeffding's bound on how far the agreeing bins can fall below their expected number.
        fewest = overlap * chances[choice] - sqrt(
            overlap * -math.log(self.miss_rate) / 2
        )
        return struct(
            (choice + lengths.start).alias("extra_bits"),
            greatest(floor(fewest), lit(1)).alias("min_bins"),
        )


def _index(items: DataFrame, lengths: _LengthPartitions) -> DataFrame:
    """The values of all items' signatures, each with the length and the bins that its item needs.

    An item leaves out its most common shingles, but always keeps so many that a document which
    contains it must hold one of them. Its signature is tuned to the overlap that is still assured.
    """
    hashes = transform("shingles", lambda shingle: _hash_words(split(shingle, " ")))
    held = items.select("item", "width", "needed", explode(hashes).alias("minimum"))
    left_out = (
        f"least(size(filter(by_rarity, own -> own.count > {_RARE_ITEMS})), needed - 1)"
    )
    indexed = expr(
        "sort_array(slice(by_rarity.minimum, 1, size(by_rarity) - left_out))"
    )
    return (
        held.join(held.groupBy("minimum").count(), "minimum")
        .groupBy("item", "width", "needed")
        .agg(expr("sort_array(collect_list(struct(count, minimum))) AS by_rarity"))
        .withColumn("left_out", expr(left_out))
        .withColumn("length", lengths.shortest(expr("needed - left_out")))
        .select("item", "width", "length.*", inline(bind(indexed, _with_bit_diffs)))
        .withColumn("bits", _distinguishing_prefix_bits(col("change")))
        .drop("change")
    )


def _minhash_signature(hashes: Column, extra_bits: int) -> Column:
    """A document's longest signature: the ``minimum`` of each filled bin, and its ``partition``."""

    def minima(ordered: Column, partition: Column) -> Column:
        shift = _HASH_BITS - _bin_bits(lit(extra_bits), partition)
        return F.filter(
            _with_bit_diffs(ordered, partition.alias("partition")),
            lambda own: call_function("shiftrightunsigned", own["change"], shift) != 0,
        )

    return bind(
        sort_array(hashes),
        lambda ordered: bind(
            _length_partition(F.size(ordered)), lambda own: minima(ordered, own)
        ),
    )


def _with_bit_diffs(ordered: Column, *more: Column) -> Column:
    """Each of some sorted hashes, and the bits in which it differs from the one before."""

    def entry(value: Column, position: Column) -> Column:
        change = coalesce(value.bitwiseXOR(get(ordered, position - 1)), lit(-1))
        return struct(value.alias("minimum"), change.alias("change"), *more)

    return transform(ordered, entry)


def _distinguishing_prefix_bits(change: Column) -> Column:
    """How many leading bits it takes to give a hash another bin than the one before it."""
    return _HASH_BITS + 1 - length(F.bin(change))


def _bin_bits(extra_bits: Column, partition: Column) -> Column:
    return greatest(partition + extra_bits, lit(1))


def _verified(candidates: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count shared shingles exactly. A text is shingled once for all its items of one width."""
    asked = candidates.join(items, "item").selectExpr(
        "*", "bigint(size(shingles)) AS n_item_shingles", "explode(shingles) AS shingle"
    )
    wanted = asked.groupBy("key", "width").agg(collect_set("shingle").alias("wanted"))
    suspects = broadcast_if_small(candidates.select("key"), _KEY_ROW_BYTES)
    own = bind(
        _extract_words(col("text")),
        lambda words: _build_shingles(words, col("width"), _spell),
    )
    held = (
        texts.join(suspects, "key", "semi")
        .distinct()
        .join(wanted, "key")
        .select("key", explode(array_intersect(own, "wanted")).alias("shingle"))
    )
    return (
        asked.join(held, ["key", "shingle"])
        .groupBy("key", "item", "item_id", "needed", "n_item_shingles")
        .agg(expr("count(*) AS n_shared"))
        .filter("n_shared >= needed")
        .select("key.*", "item_id", "n_shared", "n_item_shingles")
        .withColumn("containment", expr("n_shared / n_item_shingles"))
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _build_shingles(
    words: Column, width: Column, name: Callable[[Column], Column]
) -> Column:
    """The distinct runs of ``width`` words, each as ``name`` of them; none if there are fewer."""
    starts = sequence(lit(1), F.size(words) - width + 1)
    named = transform(starts, lambda start: name(F.slice(words, start, width)))
    return when(F.size(words) >= width, array_distinct(named)).otherwise(array())


def _hash_words(words: Column) -> Column:
    return xxhash64(words)


def _spell(words: Column) -> Column:
    return array_join(words, " ")


def _length_partition(size: Column) -> Column:
    return length(F.bin(size - 1))


def _key(id_col: str, text_col: str) -> Column:
    return struct(col(id_col).alias("doc_id"), xxhash64(text_col).alias("text_hash"))
