"""Document fingerprints that follow edit distance: Order MinHash in Spark expressions.

A text is read as a row of pieces, each up to six characters of a word, so scripts without
spaces are covered too. Every few consecutive pieces are a k-mer; repeated k-mers are told
apart by their occurrence number. The smallest hashes pick the k-mers that count, and each
signature hashes a tuple of them in the order in which they stand in the text. Two texts
share a signature only if they share those k-mers in that order, which moved or replaced
passages break.

Both functions build plain column expressions, so they run inside any projection, without a
shuffle. A text needs about 60 bytes of memory per piece while it is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Bits of a packed k-mer: its hash, then its place in the text. The hash's last bits are its slot.
#: Every slot gives one signature.
PLACE_BITS, HASH_BITS, SLOT_BITS = 27, 36, 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - HASH_BITS)


def order_minhash(text: Column | str, k: int = 2, length: int = 2) -> Column:
    """Up to 64 signatures (array<bigint>) of a text, each of `length` k-mers of `k` pieces.

    Equal texts have equal signatures. NULL, an empty text and one of white space have none. A
    text of fewer than `k` pieces is a single k-mer. White space only separates words.
    """
    text = F.col(text) if isinstance(text, str) else text
    places, rest = (1 << PLACE_BITS) - 1, HASH_BITS - SLOT_BITS

    def kmers(pieces: Column) -> Column:
        count = F.greatest(F.size(pieces) - (k - 1), F.least(F.size(pieces), F.lit(1)))
        return F.transform(
            F.slice(pieces, F.lit(1), count),
            lambda piece, i: F.shiftleft(_hash(piece, *(F.get(pieces, i + j) for j in range(1, k))), PLACE_BITS)
            .bitwiseOR(i.cast("long")),
        )

    def numbered(packed: Column) -> Column:
        """Give each later occurrence of a k-mer a hash of its own.

        Equal k-mers stand together, in text order; how many stand before one is found in
        halving steps.
        """
        steps = F.filter(F.array(*(F.lit(1 << b) for b in reversed(range(PLACE_BITS)))), lambda s: s < F.size(packed))

        def same(i: Column, own: Column) -> Column:
            return F.coalesce(F.shiftright(F.get(packed, i), PLACE_BITS) == own, F.lit(False))

        def one(x: Column, i: Column) -> Column:
            own = F.shiftright(x, PLACE_BITS)
            nth = F.aggregate(steps, F.lit(0), lambda n, s: F.when(same(i - n - s, own), n + s).otherwise(n))
            later = F.shiftleft(_hash(own, nth), PLACE_BITS).bitwiseOR(x.bitwiseAND(places))
            return F.when(same(i - 1, own), later).otherwise(x)

        return F.transform(packed, one)

    def by_slot(x: Column) -> Column:
        """Put the hash's last bits, its slot, in front."""
        value = F.shiftright(x, PLACE_BITS)
        front = F.shiftleft(value, 63 - SLOT_BITS).bitwiseAND((1 << 63) - 1)
        return front.bitwiseOR(F.shiftleft(F.shiftright(value, SLOT_BITS), PLACE_BITS)).bitwiseOR(x.bitwiseAND(places))

    def slot(x: Column) -> Column:
        return F.shiftright(x, 63 - SLOT_BITS)

    def smallest(found: Column) -> Column:
        """The `length` smallest hashes of each slot."""
        return F.filter(found, lambda x, i: F.coalesce(slot(F.get(found, i - length)) != slot(x), F.lit(True)))

    def in_text_order(x: Column) -> Column:
        value = F.shiftright(x, PLACE_BITS).bitwiseAND((1 << rest) - 1)
        return F.shiftleft(slot(x), 63 - SLOT_BITS).bitwiseOR(F.shiftleft(x.bitwiseAND(places), rest)).bitwiseOR(value)

    def signatures(chosen: Column) -> Column:
        def value(x: Column) -> Column:
            return x.bitwiseAND((1 << rest) - 1)

        def one(x: Column, i: Column) -> Column:
            later = (F.get(chosen, i + j) for j in range(1, length))
            first = F.coalesce(slot(F.get(chosen, i - 1)) != slot(x), F.lit(True))
            return F.when(first, F.xxhash64(slot(x), value(x), *(F.when(slot(y) == slot(x), value(y)) for y in later)))

        return F.array_compact(F.transform(chosen, one))

    # The sorts stand outside the lambdas, where Spark compiles them.
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,6}"), F.lit(0))
    ordered = F.sort_array(_let(F.sort_array(_let(pieces, kmers)), numbered))
    found = F.sort_array(F.transform(F.slice(ordered, 1, (1 << SLOT_BITS) * length * 2), by_slot))
    chosen = F.sort_array(_let(found, lambda x: F.transform(smallest(x), in_text_order)))
    return _let(chosen, signatures)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of signatures that two texts have in common, 0 to 1; two texts without any are alike."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)
