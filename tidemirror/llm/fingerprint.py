"""Order MinHash fingerprints, which reflect edit distance.

A text is a sequence of words, and every word starts a k-mer: the word and
the ones after it, fewer at the end of the text.  In scripts that are written
without spaces, such as Chinese or Thai, every character is a word.  Repeated k-mers are numbered
by occurrence, so they stay apart.  Their hashes lie on a circle, on which each
component of the fingerprint has a point.  The component takes the few k-mers
that follow its point, puts them back in the order of the text and hashes the
tuple.  So short texts, too, have several k-mers in every component.  So two texts
agree in a component only where they share these k-mers in the same order.

Everything is an expression over one row's array of words: no row is expanded
and nothing is moved between tasks.

Equal texts have equal fingerprints.  Nulls count as empty texts.  A text
without words has an empty fingerprint, which is like other empty ones (1.0)
and unlike all others (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"[\u0E00-\x{3FFFF}&&[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]]"
BETWEEN_WORDS = rf"\s+|(?={UNSPACED})|(?<={UNSPACED})"
COMPONENTS = 64
KMER_WORDS = 2
KMERS_PER_COMPONENT = 2
#: A k-mer's place in its text takes the low bits of a long, its hash the rest.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1


def _let(value: Column, use) -> Column:
    """Name an intermediate value inside one expression, so that it is computed once."""
    return F.transform(F.array(value), use)[0]


def _numbered(kmers: Column) -> Column:
    """Hash and place of each k-mer, with occurrences told apart.

    ``kmers`` holds hash and place packed in a long, in ascending order, so
    that occurrences of one k-mer are neighbours.  The places where a new
    k-mer begins give each run's length, and so each k-mer's number in it.
    """
    def starts(packed: Column) -> Column:
        new = F.transform(packed, lambda x, i: F.when(
            (i == 0) | (F.shiftright(x, PLACE_BITS) != F.shiftright(F.get(packed, i - 1), PLACE_BITS)), i))
        return F.array_compact(new)

    def number(packed: Column, begin: Column) -> Column:
        runs = F.transform(begin, lambda s, j: F.sequence(
            F.lit(0), F.coalesce(F.get(begin, j + 1), F.size(packed)) - s - 1))
        return F.zip_with(packed, F.flatten(runs), lambda x, n: _pack(
            F.xxhash64(F.shiftright(x, PLACE_BITS), n), x))

    return _let(kmers, lambda packed: F.when(F.size(packed) == 0, packed).otherwise(
        _let(starts(packed), lambda begin: number(packed, begin))))


def _pack(hashed: Column, place: Column) -> Column:
    """A hash in the high bits and a place in the low bits."""
    return hashed.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(PLACES)))


def component_hashes(text: Column) -> Column:
    """The fingerprint as an array with one hash per component, all null for a text without words."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")
    packed = _let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: _pack(
        F.xxhash64(x, *[F.get(w, i + k) for k in range(1, KMER_WORDS)]), i))))
    # The top bits of the new hashes say which component's point comes before a k-mer.
    def component(x: Column) -> Column:
        return F.shiftright(x, 65 - COMPONENTS.bit_length())

    half = COMPONENTS // 2

    def following(sorted_: Column, i: Column) -> Column:
        n = F.size(sorted_)
        taken = F.transform(F.sequence(F.lit(0), F.least(F.lit(KMERS_PER_COMPONENT), n) - 1),
                            lambda k: F.get(sorted_, F.pmod(i + k, n)))
        in_order = F.array_sort(F.transform(taken, lambda x: F.struct(
            x.bitwiseAND(F.lit(PLACES)), x.bitwiseAND(F.lit(~PLACES)).alias("hash"))))
        return F.xxhash64(F.transform(in_order, lambda x: x["hash"]))

    def spread(groups: Column) -> Column:
        """Components without a k-mer of their own begin with the next one that has some."""
        own = F.flatten(F.transform(groups, lambda g, j: F.array_repeat(
            g["hash"], (g["at"] - F.when(j > 0, F.get(groups, j - 1)["at"]).otherwise(-half - 1)).cast("int"))))
        return F.concat(own, F.array_repeat(
            F.get(groups, F.lit(0))["hash"], (half - 1 - F.element_at(groups, -1)["at"]).cast("int")))

    def components(sorted_: Column) -> Column:
        begins = F.array_compact(F.transform(sorted_, lambda x, i: F.when(
            (i == 0) | (component(x) != component(F.get(sorted_, i - 1))), i)))
        groups = F.transform(begins, lambda i: F.struct(
            component(F.get(sorted_, i)).alias("at"), following(sorted_, i).alias("hash")))
        return F.when(F.size(sorted_) == 0, F.array_repeat(F.lit(None).cast("bigint"), COMPONENTS)).otherwise(
            _let(groups, spread))

    return _let(F.sort_array(_numbered(packed)), components)


def fingerprint_text(components: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits per component, a dash where there is none."""
    return F.array_join(F.transform(components, lambda h: F.coalesce(F.lpad(F.hex(h), 16, "0"), F.lit("-"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of the components used by either text in which both agree, from 0 to 1."""
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda x: x))
    used = F.size(F.filter(F.zip_with(one, other, lambda a, b: a.isNotNull() | b.isNotNull()), lambda x: x))
    return F.when(used == 0, 1.0).otherwise(same / used).cast("double")
