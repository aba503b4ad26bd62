"""Compact document fingerprints using one-permutation MinHash, implemented as built-in column expressions.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, "One permutation hashing"). An empty bin is filled from the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal densification for fast and accurate minwise hashing"). Only the lowest bits of each bin are
stored, and the similarity estimate is corrected for the resulting random collisions (Li and König,
"b-bit minwise hashing").
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.functions.columns import ColumnOrName, as_column

# Number of independent probes before falling back to scanning all bins in random order, which guarantees termination.
_DIRECT_PROBES = 24


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of ``bins * bits`` bits, stored as arrays of longs.

    Texts of any length are lowercased and split on ASCII whitespace. A text shorter than a shingle forms a single
    shingle; null, empty and blank texts share one fingerprint. A fingerprint depends only on its text, so duplicate
    rows get the same fingerprint, other columns are ignored, and empty input gives an empty result.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits, with bits at most 16"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the bit-packed fingerprint of a text."""
        words = regexp_extract_all(
            lower(coalesce(as_column(text), lit(""))), lit(r"\S+"), 0
        )
        return reduce(
            _evaluate_once,
            [self._sorted_hashes, self._bin_minima, self._densified, self._packed],
            words,
        )

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles; null if either fingerprint is null."""
        low_bit_mask = lit(
            sum(1 << bit for bit in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def count_differing_bins(a: Column, b: Column) -> Column:
            shifted = [
                shiftrightunsigned(a.bitwiseXOR(b), bit) for bit in range(self.bits)
            ]
            return bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(low_bit_mask)
            )

        num_differing = aggregate(
            zip_with(left, right, count_differing_bins), lit(0), lambda acc, x: acc + x
        )
        collision_prob = 2.0**-self.bits
        estimate = (1 - num_differing / self.bins - collision_prob) / (
            1 - collision_prob
        )
        return _evaluate_once(
            estimate, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin_ends(self) -> Column:
        """Return the inclusive upper bound of each bin's hash range, in ascending order."""
        bounds = (
            (i << self._value_bits) - 1
            for i in range(1 - self.bins // 2, 1 + self.bins // 2)
        )
        return expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")

    def _sorted_hashes(self, words: Column) -> Column:
        """Return the sorted shingle hashes, with each bin's upper bound added as a sentinel so no bin is missing."""
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda i: xxhash64(*[get(words, i + n) for n in range(self.shingle_words)]),
        )
        return sort_array(concat(hashes, self._bin_ends()))

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null if the bin contains only its sentinel."""

        def is_first_in_bin(value: Column, index: Column) -> Column:
            return (index == 0) | (
                shiftright(value.bitwiseXOR(get(hashes, index - 1)), self._value_bits)
                != 0
            )

        return zip_with(
            F.filter(hashes, is_first_in_bin),
            self._bin_ends(),
            lambda x, bound: when(x != bound, x),
        )

    def _densified(self, minima: Column) -> Column:
        def fill_empty_bins(non_empty: Column) -> Column:
            def densify_bin(bin_min: Column, index: Column) -> Column:
                probes = [
                    get(minima, F.hash(index, lit(n)).bitwiseAND(self.bins - 1))
                    for n in range(_DIRECT_PROBES)
                ]
                fallbacks = transform(
                    non_empty,
                    lambda x: struct(
                        xxhash64(index, shiftright(x, self._value_bits)), x.alias("low")
                    ),
                )
                # Rehash with the empty bin's index so that bins filled from the same source collide independently.
                return coalesce(
                    bin_min,
                    xxhash64(index, coalesce(*probes, array_min(fallbacks)["low"])),
                )

            return transform(minima, densify_bin)

        return _evaluate_once(
            F.filter(minima, lambda x: x.isNotNull()), fill_empty_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(start: Column) -> Column:
            codes = [
                get(values, start + n).bitwiseAND(2**self.bits - 1)
                for n in range(bins_per_long)
            ]
            return reduce(
                operator.add,
                [shiftleft(code, n * self.bits) for n, code in enumerate(codes)],
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack_long
        )


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda part: lpad(F.hex(part), 16, "0")), "")
    )


def compare_revisions(revisions: DataFrame, hasher: MinHasher) -> DataFrame:
    """Estimate each document's similarity to its edited version and to another document.

    Args:
        revisions: Rows of ``doc_id``, ``n_chars``, ``fingerprint``, ``edited_text`` and ``next_fingerprint``.
    """
    return revisions.withColumn(
        "edited_fingerprint", hasher.fingerprint("edited_text")
    ).select(
        "doc_id",
        "n_chars",
        sha2("edited_text", 256).alias("edited_sha256"),
        as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited_fingerprint").alias("edited_fingerprint"),
        hasher.similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        hasher.similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )


def _evaluate_once(value: Column, step: Callable[[Column], Column]) -> Column:
    """Return ``step(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: step(x))[0]
