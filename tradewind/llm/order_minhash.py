"""Order MinHash: document fingerprints whose likeness falls with edits and moved text.

A text's k-mers of words are numbered by occurrence, so repeats count. Numbered k-mers are
dealt by hash into bins; in each bin the few least-hashed ones are taken, put back into text
order and hashed as a tuple. A bin with too few k-mers borrows the next ones in hash order, so
short texts tell order too. Two texts agree in a bin if they have the same k-mers there in the
same order. Everything is Spark's own array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.components import kept, measured

KMER = 5  # words
TUPLE = 2  # k-mers per bin
BIN_BITS = 6
LONGEST_WORDS = 20  # mean characters between blanks; beyond that a text's script sets none between words
POSITION_BITS = 28  # of a packed k-mer; the 35 bits above hold its hash
POSITIONS = (1 << POSITION_BITS) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _pack(digest: Column, position: Column) -> Column:
    return digest.bitwiseAND(F.lit((1 << 63) - 1 - POSITIONS)).bitwiseOR(position.cast("long"))


def _hash_of(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def _bin_of(packed: Column) -> Column:
    return F.shiftright(packed, 63 - BIN_BITS)


def _first_with_hash(ordered: Column, digest: Column) -> Column:
    """Index of the first entry of a sorted array with this hash, by bisection."""
    def halve(range_: Column, _: Column) -> Column:
        middle = F.shiftright(range_["low"] + range_["high"], 1)
        below = (range_["low"] < range_["high"]) & (_hash_of(F.get(ordered, middle)) < digest)
        return F.struct(F.when(below, middle + 1).otherwise(range_["low"]).alias("low"),
                        F.when(below, range_["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.size(ordered).alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(ordered) + 1)).cast("int")), start, halve, lambda r: r["low"])


def _numbered(ordered: Column) -> Column:
    """Hash each repeated k-mer of a sorted array anew, with the number of equal ones before it."""
    def number(packed: Column, i: Column) -> Column:
        second = F.coalesce(packed.bitwiseXOR(F.get(ordered, i - 2)) > POSITIONS, F.lit(True))
        occurrence = F.when(second, 1).otherwise(i - _first_with_hash(ordered, _hash_of(packed)))
        repeats = packed.bitwiseXOR(F.get(ordered, i - 1)) <= POSITIONS  # NULL for the first
        return F.when(repeats, _pack(F.xxhash64(_hash_of(packed), occurrence), packed.bitwiseAND(F.lit(POSITIONS)))).otherwise(packed)

    return F.transform(ordered, number)


def _tuples(least: Column) -> Column:
    """One number per filled bin: the bin, then a hash of its k-mers in text order.

    A bin that holds fewer than TUPLE k-mers takes the next ones in hash order; after the last comes the first.
    """
    round_ = F.concat(least, F.slice(least, 1, TUPLE - 1))

    def of(packed: Column, i: Column) -> Column:
        members = F.slice(round_, i + 1, TUPLE)
        in_order = F.array_sort(F.transform(members, lambda m: F.struct(m.bitwiseAND(F.lit(POSITIONS)).alias("at"), _hash_of(m).alias("hash"))))
        digest = F.xxhash64(F.transform(in_order, lambda m: m["hash"]))
        number = F.shiftleft(_bin_of(packed), 32 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(digest, 32 + BIN_BITS))
        return F.when((i == 0) | (_bin_of(F.get(least, i - 1)) != _bin_of(packed)), number)

    return F.filter(F.transform(least, of), lambda n: n.isNotNull())


def signature(text: Column) -> Column:
    """Order MinHash signature of a text, an array of at most 2**BIN_BITS numbers; NULL counts as empty.

    Words are what stands between blanks. Characters take their place in a text of fewer than KMER
    words and in one whose script has no blanks; fewer than KMER characters, also none, are one k-mer.
    """
    def parts(whole: Column) -> Column:
        by_blank = F.size(F.split(whole, " "))
        spaced = (by_blank >= KMER) & (F.length(whole) <= by_blank * LONGEST_WORDS)
        return F.split(whole, F.when(spaced, " ").otherwise(""))

    words = F.transform(_with(F.coalesce(text, F.lit("")), parts), lambda w: F.xxhash64(w))
    kmers = _with(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - KMER, F.lit(0))), lambda i: _pack(F.xxhash64(F.slice(w, i + 1, KMER)), i)))
    numbered = F.sort_array(_with(F.sort_array(kmers), _numbered))
    least = _with(numbered, lambda n: F.filter(n, lambda p, i: (i < TUPLE) | (_bin_of(F.get(n, i - TUPLE)) != _bin_of(p))))
    return _with(least, _tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins filled in either signature that agree, from 0 to 1."""
    def bins(s: Column) -> Column:
        return F.transform(s, lambda n: F.shiftright(n, 32 - BIN_BITS))

    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(signature_: Column) -> Column:
    """The signature as hex digits, eight per bin."""
    return F.array_join(F.transform(signature_, lambda n: F.lpad(F.lower(F.hex(n)), 8, "0")), "")


def followers(ids: DataFrame) -> DataFrame:
    """(id, before): for each id the next larger one, and for the largest the least.

    Ids are range-partitioned; what lies across a border comes from one row per partition.
    """
    placed = kept(ids.distinct().repartitionByRange("id").select("id", F.spark_partition_id().alias("part")))
    ends = placed.groupBy("part").agg(F.min("id").alias("least"))
    across = ends.select("part", F.coalesce(F.lead("least").over(Window.orderBy("part")), F.min("least").over(Window.partitionBy(F.lit(1)))).alias("across"))
    inside = F.lead("id").over(Window.partitionBy("part").orderBy("id"))
    return placed.select("*", inside.alias("inside")).join(across, "part").select("id", F.coalesce("inside", "across").alias("before"))


def edit_likeness(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare.

    In the edited text the last half (rounded down) of the code points is replaced by as many
    from the start of the next document, in descending order of id; the first follows the last.
    Returns per row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next document).
    NULL texts are empty, a NULL id is the smallest. Of rows that share an id, the one with the
    greatest text is what the row before them continues with.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), F.lit(-(2**63))).cast("long").alias("id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Where ids are dense the document before an id is id + 1; only the exceptions are looked up.
    gaps = measured(followers(plain.select("id")).where("before <= id or before - 1 != id"))
    following = plain.join(gaps, "id", "left").select(F.expr("coalesce(before, id + 1)").alias("id"),
                                                      F.struct(F.col("text"), signature(F.col("text")).alias("print")).alias("next"))
    if not plain.groupBy("id").count().where("count > 1").isEmpty():
        following = following.groupBy("id").agg(F.max("next").alias("next"))
    half = F.expr("cast(floor(length(text) / 2) as int)")
    own = plain.select("doc_id", "id", F.length("text").cast("long").alias("n_chars"), half.alias("half"),
                       F.substring(F.col("text"), F.lit(1), F.length("text") - half).alias("start"), signature(F.col("text")).alias("print"))
    edited = own.join(following, "id").select(
        "doc_id", "n_chars", "print", F.col("next.print").alias("next_print"),
        F.concat("start", F.substring(F.col("next.text"), F.lit(1), F.col("half"))).alias("edited"))
    compared = edited.select("*", signature(F.col("edited")).alias("edited_print"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("print")).alias("fingerprint"),
                           as_text(F.col("edited_print")).alias("edited_fingerprint"), likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                           likeness(F.col("print"), F.col("next_print")).alias("near_next"))
