"""Near-duplicate documents by SimHash, through an inverted index on positional bytes.

Two 64-bit fingerprints that differ in at most two bits differ in at most two of
their eight bytes, so they share at least six positional bytes (same byte, same
position). A list of the index holds the fingerprints that agree on two of the
four byte pairs; any such two fingerprints meet in at least one list. For every
pair that meets, the shared positional bytes are tallied; pairs with fewer than
the guaranteed minimum are dropped and the others verified bit by bit. (Lists on
one positional byte would each hold 1/256 of all documents, and their pairs grow
with the square of the corpus.)

A group of many slightly different copies can fill one list. Fingerprints of
such a long list are linked without pairs: two of them differ in at most two
bits exactly if some 64-bit value is within one bit of both, so each is linked to
the smallest fingerprint around every such value.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdiff.llm.common import cut
from bookdiff.llm.components import connected_components
from bookdiff.llm.fingerprints import fingerprint

# Longest list of which all pairs are looked at.
LONGEST_LIST = 256


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    longest_list: int = LONGEST_LIST,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that the document reaches over links of at
    most ``max_bits`` (0 to 2) differing bits, its own included. Null and empty
    texts have fingerprint zero and link to each other. Repeated rows stay as
    many rows. Rows without an id get a component too, but never name one: it is
    null if no member has an id. Other columns are ignored.
    """
    prints = cut(docs.select(F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("print")))
    classes = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    links = similar_fingerprints(classes.select("print"), max_bits, longest_list)
    groups = connected_components(links)
    # The smallest fingerprint names a group first, then the smallest id of all its classes.
    grouped = classes.join(groups, classes.print == groups.node, "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links ``(a, b)`` that connect every two of the distinct ``print`` values within ``max_bits``.

    Pairs of long lists may be connected through further fingerprints instead of
    directly, so use the links for components, not as the list of all pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where("false")
    index = prints.select("print", F.explode(F.array(*_list_keys(F.col("print")))).alias("key"))
    lengths = index.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    listed = cut(index.join(lengths, "key"))
    short = listed.where(F.col("length") <= longest_list).select("key", "print")
    a, b = F.col("a"), F.col("b")
    pairs = (
        short.withColumnRenamed("print", "a")
        .join(short.withColumnRenamed("print", "b"), "key")
        .where(a < b)
        .where(_shared_bytes(a, b) >= 8 - max_bits)
        .where(F.bit_count(a.bitwiseXOR(b)) <= max_bits)
        .select("a", "b")
    )
    long = listed.where(F.col("length") > longest_list).select("print").distinct()
    around = long.select("print", F.explode(_within_one_bit(F.col("print"), max_bits)).alias("value"))
    nearest = around.groupBy("value").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1")
    hubs = around.join(nearest, "value").select(F.col("print").alias("a"), F.col("least").alias("b")).where(a != b)
    return pairs.union(hubs).distinct()


def _list_keys(value: Column) -> list[Column]:
    """One key per choice of two of the four byte pairs: the choice and their 32 bits."""
    part = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    return [
        F.lit(n << 32).bitwiseOR(F.shiftleft(part[i], 16)).bitwiseOR(part[j])
        for n, (i, j) in enumerate(combinations(range(4), 2))
    ]


def _shared_bytes(a: Column, b: Column) -> Column:
    """At how many of the eight positions both have the same byte."""
    differing = a.bitwiseXOR(b)
    same = [
        (F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for i in range(8)
    ]
    return reduce(lambda x, y: x + y, same)


def _within_one_bit(value: Column, max_bits: int) -> Column:
    """For two bits, all values within one bit; for one bit, the value of each pair of neighbours with the bit cleared."""
    bits = [F.lit((1 << i) - (1 << 64) * (i == 63)).cast("long") for i in range(64)]
    if max_bits == 2:
        return F.array(value, *(value.bitwiseXOR(bit) for bit in bits))
    # Neighbours that differ in bit i share bit number i and the value without that bit.
    return F.array(
        *(F.struct(F.lit(i).alias("bit"), value.bitwiseAND(F.bitwise_not(bit)).alias("rest")) for i, bit in enumerate(bits))
    )
