"""Order MinHash fingerprints: signatures that follow edit distance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCHES = 64
POSITION_BITS = 24


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def order_minhash(text: Column, kmer_words: int = 2, picks: int = 2) -> Column:
    """Fingerprint of a whole text, as signatures joined by blanks.

    Every run of ``kmer_words`` words is a k-mer; its further occurrences in the text are
    numbered and count as k-mers of their own. The hash of k-mer and number deals the
    k-mers into ``SKETCHES`` ranges. Of each range, the ``picks`` smallest are kept in the
    order in which the text has them, and hashed together. So a signature stays the same
    only if both its k-mers and their order do. A range with fewer k-mers, as short texts
    have, picks from all k-mers of the text instead, by a hash of its own.

    Equal texts have equal fingerprints. Words are parted by white space. A text of fewer
    words than a k-mer is one k-mer; an empty or null text has an empty fingerprint.
    Positions count up to 2**24, beyond which they start again.
    """
    hash_mask, low = ~((1 << POSITION_BITS) - 1), (1 << POSITION_BITS) - 1

    def placed(value: Column, position: Column) -> Column:
        """Hash in the high bits, without its sign, and position in the low bits."""
        return value.bitwiseAND(F.lit(hash_mask & ((1 << 63) - 1))).bitwiseOR(position.bitwiseAND(F.lit(low)))

    def kmers(words: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - (kmer_words - 1), F.least(F.size(words), F.lit(1)))),
                lambda word, i: placed(F.xxhash64(word, *[F.get(words, i + j) for j in range(1, kmer_words)]), i.cast("long")),
            )
        )

    def hash_of(x: Column) -> Column:
        return F.shiftright(x, POSITION_BITS)

    def numbered(found: Column) -> Column:
        """Hash again with the occurrence number where a k-mer is not the first of its kind."""
        starts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (hash_of(F.get(found, i)) != hash_of(F.get(found, i - 1))))
        repeated = let(
            starts,
            lambda s: F.flatten(
                F.transform(
                    s,
                    lambda start, run: F.transform(
                        F.slice(found, start + 1, F.coalesce(F.get(s, run + 1), F.size(found)) - start),
                        lambda x, number: F.when(number == 0, x).otherwise(placed(F.xxhash64(hash_of(x), number), x)),
                    ),
                )
            ),
        )
        return F.when(F.size(found) == 0, found).otherwise(F.sort_array(repeated))

    shift = 63 - (SKETCHES.bit_length() - 1)

    def sketch_of(x: Column) -> Column:
        return F.shiftright(x, shift)

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: F.when(i < picks, F.lit(True)).otherwise(sketch_of(F.get(ordered, i - picks)) != sketch_of(x)))

    def signature(sketch: Column, own: Column) -> Column:
        in_text_order = F.transform(
            F.array_sort(F.transform(own, lambda x: F.struct(x.bitwiseAND(F.lit(low)).alias("at"), hash_of(x).alias("kmer")))),
            lambda x: x["kmer"],
        )
        return F.concat(F.lpad(F.hex(sketch), 2, "0"), F.lpad(F.hex(F.xxhash64(in_text_order).bitwiseAND(F.lit(0xFFFFFF))), 6, "0"))

    def picked_from_all(every: Column, sketch: Column) -> Column:
        return F.slice(F.sort_array(F.transform(every, lambda x: placed(F.xxhash64(hash_of(x), sketch), x))), 1, picks)

    def signatures(every: Column, kept: Column) -> Column:
        def starts_full_range(x: Column, i: Column) -> Column:
            is_first = (i == 0) | (sketch_of(F.get(kept, i - 1)) != sketch_of(x))
            return is_first & F.coalesce(sketch_of(F.get(kept, i + (picks - 1))) == sketch_of(x), F.lit(False))

        full = F.filter(F.transform(kept, lambda x, i: F.when(starts_full_range(x, i), i)), lambda i: i.isNotNull())
        sketches = F.array(*[F.lit(s).cast("long") for s in range(SKETCHES)])

        def of_all_ranges(starts: Column) -> Column:
            others = F.array_except(sketches, F.transform(starts, lambda i: sketch_of(F.get(kept, i))))
            return F.concat(
                F.transform(starts, lambda i: signature(sketch_of(F.get(kept, i)), F.slice(kept, i + 1, picks))),
                F.transform(others, lambda s: signature(s, picked_from_all(every, s))),
            )

        return F.when(F.size(every) == 0, F.lit("")).otherwise(F.array_join(F.sort_array(let(full, of_all_ranges)), " "))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return let(words, lambda w: let(kmers(w), lambda k: let(numbered(k), lambda n: let(smallest(n), lambda s: signatures(n, s)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures among the sketches that either fingerprint has: 0 to 1.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    left, right = (F.filter(F.split(x, " "), lambda s: s != "") for x in (a, b))
    sketches = F.size(F.array_union(*(F.transform(x, lambda s: F.substring(s, 1, 2)) for x in (left, right))))
    return F.when(sketches == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / sketches)
