"""Document fingerprints that notice moved text: order MinHash on k-mers.

Ordinary MinHash sees a text as a set, so shuffled paragraphs look untouched.
Here every k-mer is numbered by its occurrence, each entry of a fingerprint
picks the two k-mers that its own order of hashes puts first, brings them back
into the order of the text and hashes that pair. Two texts agree on an entry only if
they share those k-mers in the same order, which is likely when few edits
lead from one to the other.

Every k-mer of a text is hashed once. The entries then choose among the
occurrences of the k-mers with the smallest hashes, a sample that equal parts
of two texts have in common. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes in a k-mer, distinct k-mers in a text's sample, entries in a fingerprint.
LENGTH, SAMPLE, ENTRIES = 5, 64, 32
#: A number holds a hash in its upper bits and a place in the text in so many lower ones.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _smallest(raw: Column, n: Column) -> Column:
    """Every occurrence of the ``SAMPLE`` k-mers with the smallest hashes, as sorted numbers of hash and place.

    ``n`` is the number of k-mers. A threshold keeps most of them from being
    sorted. If it lets too few through, as in a text that repeats itself, a
    wider one is tried; the result is the same with any that is wide enough.
    """
    kmer = lambda i: F.xxhash64(F.substring(raw, i, F.lit(LENGTH)))

    def below(limit: Column) -> Column:
        """K-mers whose hash is up to ``limit``."""
        passed = F.filter(F.sequence(F.lit(1), n), lambda i: kmer(i) <= limit)
        return F.sort_array(F.transform(passed, lambda i: kmer(i).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))))

    def limit(share: Column) -> Column:
        return F.when(share >= 1, F.lit((1 << 63) - 1)).otherwise((F.lit(-(2.0**63)) + share * 2.0**64).cast("long"))

    def cut(found: Column) -> Column:
        kinds = F.array_distinct(F.transform(found, lambda x: F.shiftright(x, PLACE_BITS)))

        def up_to_last(kinds: Column) -> Column:
            last = F.coalesce(F.get(kinds, F.lit(SAMPLE - 1)), F.try_element_at(kinds, F.lit(-1)))
            kept = _let(last, lambda last: F.filter(found, lambda x: F.shiftright(x, PLACE_BITS) <= last))
            return F.struct((F.size(kinds) > SAMPLE).alias("enough"), kept.alias("kept"))

        return _let(kinds, up_to_last)

    start = F.struct(F.lit(False).alias("enough"), F.array().cast("array<long>").alias("kept"))
    shares = F.transform(F.array(*(F.lit(float(x)) for x in (1.6, 32))), lambda x: x * SAMPLE / n)
    tried = F.concat(F.filter(shares, lambda x: x < 1), F.array(F.lit(1.0)))
    widen = lambda got, share: F.when(got["enough"], got).otherwise(_let(_let(limit(share), below), cut))
    return F.aggregate(tried, start, widen, lambda got: got["kept"])


def _numbered(found: Column) -> Column:
    """The k-mers of the sample in the order of the text: a hash of each with its occurrence number."""
    kind = lambda i: F.shiftright(F.get(found, i), PLACE_BITS)
    first = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (kind(i) != kind(i - 1)))

    def of_kind(firsts: Column) -> Column:
        def occurrences(start: Column, number: Column) -> Column:
            end = F.coalesce(F.get(firsts, number + 1), F.size(found))
            hashed = lambda x, i: F.shiftrightunsigned(F.xxhash64(F.shiftright(x, PLACE_BITS), i), PLACE_BITS + 1)
            by_place = lambda x, i: F.shiftleft(x.bitwiseAND(F.lit(PLACE)), 63 - PLACE_BITS).bitwiseOR(hashed(x, i))
            return F.transform(F.slice(found, start + 1, end - start), by_place)

        return F.flatten(F.transform(firsts, occurrences))

    return F.transform(F.sort_array(_let(first, of_kind)), lambda x: F.shiftleft(x, PLACE_BITS))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text: an array of 32 integers, equal for equal texts.

    A text shorter than a k-mer counts as one k-mer. An empty text has a
    fingerprint of zeros, and a null text counts as empty. Texts may have up to
    2**28 bytes.
    """
    text = F.col(text) if isinstance(text, str) else text

    def entry(kmers: Column) -> Callable[[Column], Column]:
        def pair_hash(number: Column) -> Column:
            """The two k-mers that this entry's own hash makes smallest, hashed in the order of the text."""

            def of_ranked(ranked: Column) -> Column:
                def with_least(least: Column) -> Column:
                    after = F.array_position(ranked, F.coalesce(F.array_min(F.filter(ranked, lambda x: x > least)), least))
                    return _let(after, lambda j: _let(F.array_position(ranked, least), lambda i: in_order(F.least(i, j), F.greatest(i, j))))

                return _let(F.array_min(ranked), with_least)

            in_order = lambda i, j: F.hash(F.get(kmers, i - 1), F.get(kmers, j - 1))
            return _let(F.transform(kmers, lambda x: F.xxhash64(x, number)), of_ranked)

        return pair_hash

    def of_bytes(raw: Column) -> Column:
        found = _smallest(raw, F.greatest(F.octet_length(raw) - (LENGTH - 1), F.lit(1)))
        entries = F.sequence(F.lit(1), F.lit(ENTRIES))
        return _let(found, lambda x: _let(_numbered(x), lambda kmers: F.transform(entries, entry(kmers))))

    blank = F.array_repeat(F.lit(0), ENTRIES)
    return F.when(F.coalesce(F.octet_length(text), F.lit(0)) == 0, blank).otherwise(_let(text.cast("binary"), of_bytes))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of entries on which two fingerprints agree, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    agree = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return agree / F.lit(float(ENTRIES))


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each entry."""
    fingerprint = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    digits = lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
    return F.array_join(F.transform(fingerprint, digits), "")
