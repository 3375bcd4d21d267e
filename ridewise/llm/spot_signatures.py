"""Document fingerprints by spot signatures, with DataFrame functions only.

Common words (anchors) lie all over a text that is written by people.  Each one
starts a signature: the chain of the next content words, past other anchors.  A
fingerprint is the sorted set of a text's hashed signatures.  Sets are
partitioned by length: where the lengths of two sets alone keep their Jaccard
likeness under ``LEAST_LIKENESS``, they are in partitions too far apart and are
not compared.

Defined results: a null text counts as empty; texts without a signature take
their words as signatures, and a text without words has the empty fingerprint.
Two empty fingerprints have likeness 1, an empty and another one 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import kept

#: Words so common in English, French, German and Spanish that they mark written text.
ANCHORS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "dans de des du en est et la le les pas pour que qui sur un une "
    "das den der die für ist mit nicht und von zu "
    "como con del el las los no para por se y"
).split()
CHAIN_WORDS = 2
#: Likeness under this counts as none where the lengths of the sets show it.
LEAST_LIKENESS = 0.1
#: Documents are near duplicates from this likeness on.
NEAR = 0.8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hashed(words: Column) -> Column:
    return F.xxhash64(words).bitwiseAND(2**32 - 1)


def signatures(text: Column, chain: int = CHAIN_WORDS) -> Column:
    """The sorted distinct hashes of a text's signatures."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # what stands between anchors: each part but the first follows one, and is blank between anchors in a row
    parts = F.split(words, f" (?:{'|'.join(ANCHORS)})(?= )")
    following = F.filter(F.transform(F.slice(parts, F.lit(2), F.size(parts)), F.trim), lambda part: part != "")

    def chains(following: Column) -> Column:
        def first_words(part: Column, at: Column) -> Column:
            joined = F.concat_ws(" ", part, *[F.get(following, at + step) for step in range(1, chain)])
            return _hashed(F.substring_index(joined, " ", chain))

        return F.array_distinct(F.transform(following, first_words))

    plain = F.array_distinct(F.transform(F.filter(F.split(words, " "), lambda word: word != ""), _hashed))
    return F.array_sort(_let(_let(following, chains), lambda found: F.when(F.size(found) > 0, found).otherwise(plain)))


def fingerprint(found: Column) -> Column:
    """Signatures as a string: 8 hexadecimal digits for each."""
    return F.lower(F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def length_partition(found: Column, least: float = LEAST_LIKENESS) -> Column:
    """The partition of a set by its length; sets two or more apart can't reach the likeness ``least``."""
    return F.floor(F.log(F.size(found) + F.lit(0.5)) / -F.log(F.lit(least)))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard likeness of two sets of signatures, without comparing those whose lengths rule it out."""
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    both = F.size(F.array_intersect(one, other))
    far = F.abs(length_partition(one) - length_partition(other)) > 1
    return (
        F.when(longer == 0, 1.0)
        .when(far | (shorter < longer * LEAST_LIKENESS), 0.0)
        .otherwise(both / (F.size(one) + F.size(other) - both))
    )


def near_documents(documents: DataFrame, least: float = NEAR) -> tuple[DataFrame, DataFrame]:
    """All near duplicates: (doc_id, class_id) of each row, and pairs of classes (class_id, other_id, likeness).

    Documents with equal fingerprints are one class, named by its smallest
    doc_id; a class without any id has a null name and no pairs.  Two sets that
    reach ``least`` share one of the rarest signatures of each, so only those are
    looked up, within their own and the next partition by length.  A shared
    signature counts only if enough signatures follow it in both sets.
    """
    signed = documents.select("doc_id", signatures(F.col("text")).alias("signatures"))
    signed = kept(signed.withColumn("content", F.sha2(fingerprint(F.col("signatures")), 256)))
    sets = kept(signed.groupBy("content").agg(F.min("doc_id").alias("class_id"), F.first("signatures").alias("signatures")))
    members = signed.join(sets.select("content", "class_id"), "content").select("doc_id", "class_id")

    sets = sets.where("class_id is not null").select("class_id", "signatures")
    each = sets.select("class_id", length_partition(F.col("signatures"), least).alias("part"), F.explode("signatures").alias("signature"))
    ranked = each.join(each.groupBy("signature").agg(F.count("*").alias("sets")), "signature")
    ranked = ranked.groupBy("class_id", "part").agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("rarest"))
    n, slack = F.size("rarest"), 1e-9  # products with ``least`` may be off by a rounding error
    looked_up = F.slice("rarest", F.lit(1), n - F.ceil(n * least - slack).cast("int") + 1)
    rare = ranked.select("class_id", "part", n.alias("n"), F.posexplode(looked_up).alias("at", "x"))
    rare = rare.select("class_id", "part", (F.col("n") - F.col("at")).alias("left"), "n", F.col("x.signature").alias("signature"))

    a, b = rare.alias("a"), rare.withColumn("next", F.explode(F.array("part", F.col("part") - 1))).alias("b")
    once = (F.col("a.part") < F.col("b.part")) | (F.col("a.class_id") < F.col("b.class_id"))
    enough = F.least("a.left", "b.left") >= (F.col("a.n") + F.col("b.n")) * (least / (1 + least)) - slack
    same = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.part") == F.col("b.next"))
    ids = [F.col("a.class_id"), F.col("b.class_id")]
    pairs = a.join(b, same & once & enough).select(F.least(*ids).alias("class_id"), F.greatest(*ids).alias("other_id")).distinct()
    others = sets.select(F.col("class_id").alias("other_id"), F.col("signatures").alias("other"))
    compared_pairs = pairs.join(sets, "class_id").join(others, "other_id")
    found = compared_pairs.select("class_id", "other_id", likeness(F.col("signatures"), F.col("other")).alias("likeness"))
    return members, found.where(F.col("likeness") >= least - slack)


def compared(rows: DataFrame) -> DataFrame:
    """Fingerprints and likenesses of rows (doc_id, text, signatures, edited, next_signatures)."""
    found = rows.withColumn("edited_signatures", signatures(F.col("edited")))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )
