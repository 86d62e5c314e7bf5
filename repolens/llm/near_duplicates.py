"""Find near copies among whole texts by weighted similarity.

A text is a weighted set of five-word shingles: how often each occurs in it,
times its inverse document frequency, so shared boilerplate counts little. A
word changed within boilerplate makes rare shingles, which count as little as
those around them; else they would outweigh all that two copies share.
Consistent weighted sampling draws shingles such that two texts draw the same
one with the probability of their weighted Jaccard similarity. Texts that agree
on a band of draws are proposed as copies, and the similarity itself, computed
from both texts, decides.

Copies form groups of any size. Within a band the text that meets most others
leads and is compared with every other text, so a group of n copies costs about
n comparisons instead of n squared. Texts that share a band and are still in
different classes then, such as revisions far apart or texts of one template,
are all compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.keyset import KeySet
from repolens.llm.words import ALPHANUMERIC, FOLDED_CODES, blocks, mix, split_words, text_buffers, windows
from repolens.operators.components import connected_components, stored
from repolens.session import checkpoint_root

SHINGLE_WORDS = 5

#: Two texts of similarity 0.8 share no band of three draws with probability (1 - 0.8 ** 3) ** 12, 1 in 5,000.
BANDS, ROWS = 12, 3

#: Shingles in a smaller share of documents all count as this rare, which bounds the table of common ones. Where
#: texts are longer than 4 KB on average the share is higher, so that the table has 2 million rows at the very most.
COMMON, COMMON_BYTES = 0.001, 1 << 22

#: Shingles in a row that must be rare to count as such. One changed word makes SHINGLE_WORDS of them.
STRETCH = 5 * SHINGLE_WORDS

#: Shingles that are counted together before those that cannot be common are forgotten.
_COUNTED = 2_000_000

#: How often a shingle must at least occur in a part of the documents to be taken for a common one.
_OFTEN = 8

#: Texts and bytes of one part of a band. A band with more is dealt into parts that meet in blocks of two.
PART_TEXTS, PART_BYTES = 1024, 4 << 20

#: Bits of a shingle's key that are kept beside the number of its text.
_KEY_BITS = 44
_KEY = (1 << _KEY_BITS) - 1

_random = np.random.default_rng(1983)
_MULTIPLIERS = _random.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Quantiles of the Gamma(2, 1) distribution at 2 ** 16 evenly spaced probabilities.
_grid = np.geomspace(1e-4, 40, 400_000)
_GAMMA = np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + _grid) * np.exp(-_grid), _grid).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_UNIT = ((np.arange(65536) + 0.5) / 65536).astype(np.float32)


def shingles(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) in reading order; a text of one to four words has one shingle of all its words."""
    words = split_words(data, at, ALPHANUMERIC, FOLDED_CODES)
    first, key = windows(words, SHINGLE_WORDS)
    text = words.owner()[first]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        whole = [mix(np.array([len(k), *k], np.uint64).cumsum().cumsum()[-1:]) for k in
                 (words.key[words.first[i] : words.first[i + 1]] for i in short)]
        place = np.searchsorted(text, short)
        text, key = np.insert(text, place, short), np.insert(key, place, np.concatenate(whole))
    return text, key & np.uint64(_KEY)


def in_stretches(weight: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each weight lowered to what a stretch of STRETCH shingles around it has throughout.

    A stretch may reach beyond its text, so short texts keep their weights.
    """
    if not len(weight):
        return weight
    place = np.arange(len(weight)) + (text + 1) * STRETCH
    out = np.full(place[-1] + STRETCH + 1, np.inf, np.float32)
    out[place] = weight
    for lower in (np.minimum, np.maximum):
        length = 1
        while length < STRETCH:
            step = min(length, STRETCH - length)
            out = lower(out[:-step], out[step:])
            length += step
    return out[place - STRETCH + 1]


class Rarity:
    """Inverse document frequency of the common shingles; all others share the highest value."""

    def __init__(self, docs: DataFrame):
        total, length = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
        share = max(COMMON, (length or 0) / max(1, total) / COMMON_BYTES)

        def counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)

        def rows(key: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], ["shingle", "count"])

        def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for _, data, at in blocks(batch.column(0)):
                    text, key = shingles(data, at)
                    packed = np.sort((text.astype(np.uint64) << np.uint64(_KEY_BITS)) | key)
                    yield len(at) - 1, packed[np.diff(packed, prepend=~packed[:1]) != 0] & np.uint64(_KEY)

        def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
            texts, keys = 0, []
            for more, key in distinct(batches):
                texts, keys = texts + more, [*keys, key]
                if sum(map(len, keys)) >= _COUNTED:
                    yield texts, keys
                    texts, keys = 0, []
            yield texts, keys

        def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Every text takes half the limit from each count, and counts below zero are forgotten. A shingle loses at
            # most half the limit for all texts by that, so one that is common still has the other half at the end.
            key, left, total = np.zeros(0, np.uint64), np.zeros(0), 0
            for texts, keys in runs(batches):
                every, count = counted([key, *keys])
                count = count - share / 2 * texts
                count[np.searchsorted(every, key)] += left - 1
                key, left, total = every[count >= 0], count[count >= 0], total + texts
            key = key[left >= share / 2 * total - 1e-6]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["shingle"])

        # What is common among all documents is common in at least one part of them. In a part of few texts a single
        # occurrence would be enough, so small parts are joined.
        texts, schema = docs.select("text"), "shingle long, count long"
        parts = texts.coalesce(max(1, int(share * total / _OFTEN)))
        some = parts.mapInArrow(candidates, "shingle long").distinct()
        known = KeySet(some, F.shiftleft("shingle", 64 - _KEY_BITS))

        def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, key in distinct(batches):
                yield rows(*counted([key[known.has(key << np.uint64(64 - _KEY_BITS))]]))

        common = texts.mapInArrow(counts, schema).groupBy("shingle").agg(F.sum("count").alias("count"))
        common = common.where(F.col("count") >= share * total).orderBy("shingle").toArrow()
        self.known = known
        self.keys = common["shingle"].to_numpy().view(np.uint64)
        self.values = np.log1p(total / common["count"].to_numpy()).astype(np.float32)
        self.highest = np.float32(np.log1p(1 / share if share * total > 1 else max(1, total)))

    def of(self, shingle: np.ndarray) -> np.ndarray:
        out = np.full(len(shingle), self.highest, np.float32)
        if len(self.keys):
            maybe = np.flatnonzero(self.known.has(shingle << np.uint64(64 - _KEY_BITS)))
            place = np.minimum(np.searchsorted(self.keys, shingle[maybe]), len(self.keys) - 1)
            found = self.keys[place] == shingle[maybe]
            out[maybe[found]] = self.values[place[found]]
        return out


def weighted_shingles(data: np.ndarray, at: np.ndarray, rarity: Rarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight), sorted, with one row for all occurrences of a shingle in a text."""
    text, shingle = shingles(data, at)
    weight = in_stretches(rarity.of(shingle), text)
    packed = (text.astype(np.uint64) << np.uint64(_KEY_BITS)) | shingle
    low = np.flatnonzero(weight < rarity.highest)
    lowered, less = packed[low], rarity.highest - weight[low].astype(float)
    packed.sort()
    start = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
    packed, times = packed[start], np.diff(start, append=len(packed))
    total = times * float(rarity.highest) - np.bincount(np.searchsorted(packed, lowered), less, len(packed))
    return (packed >> np.uint64(_KEY_BITS)).astype(np.int64), packed & np.uint64(_KEY), total


def draw_bands(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(texts that have shingles, one key for each of their bands)."""
    start = np.flatnonzero(np.diff(text, prepend=-1))
    out = np.empty((len(start), BANDS), np.uint64)
    if not len(start):
        return text[start], out
    log_weight = np.log(weight).astype(np.float32)
    base = mix(shingle)
    for band in range(BANDS):
        together = np.full(len(start), band, np.uint64)
        for row in range(ROWS):
            h = base * _MULTIPLIERS[band * ROWS + row]
            h ^= h >> np.uint64(29)
            r = _GAMMA[h >> np.uint64(48)]
            beta = _UNIT[(h >> np.uint64(32)) & np.uint64(65535)]
            step = np.floor(log_weight / r + beta)
            rank = _LOG_GAMMA[(h >> np.uint64(16)) & np.uint64(65535)] - r * (step - beta + 1)
            # The lowest rank wins; the draw is the shingle and the step of its weight.
            rank = (np.clip(rank + 64, 0, 127) * np.float32(2**24)).astype(np.uint64) << np.uint64(32)
            drawn = (h + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B9)) & np.uint64(0xFFFFFFFF)
            together = mix(together) + np.minimum.reduceat(rank | drawn, start)
        out[:, band] = mix(together)
    return text[start], out


def similarity(a: pa.Array, b: pa.Array, rarity: Rarity) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 where either has no words."""
    out = np.zeros(len(a))
    for low in range(0, len(a), 256):
        sides = []
        for column in (a, b):
            data, at = text_buffers(column.slice(low, 256))
            text, shingle, weight = weighted_shingles(data[at[0] : at[-1]], at - at[0], rarity)
            sides.append(((text.astype(np.uint64) << np.uint64(_KEY_BITS)) | shingle, weight))
        (left, left_weight), (right, right_weight) = sides
        _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
        rows = min(256, len(a) - low)
        text = lambda key: (key >> np.uint64(_KEY_BITS)).astype(np.int64)
        shared = np.bincount(text(left[i]), np.minimum(left_weight[i], right_weight[j]), rows)
        total = np.bincount(text(left), left_weight, rows) + np.bincount(text(right), right_weight, rows)
        out[low : low + rows] = shared / np.maximum(total - shared, 1e-9)
    return out


def _signed(docs: DataFrame, rarity: Rarity) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in blocks(batch.column(3), 1 << 20):
                owner, bands = draw_bands(*weighted_shingles(data, at, rarity))
                size = np.zeros(len(at), np.int64)
                size[owner + 1] = BANDS
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum(size).astype(np.int32)), pa.array(bands.ravel().view(np.int64))
                )
                ids = [batch.column(c)[rows] for c in range(3)]
                yield pa.RecordBatch.from_arrays([*ids, lists], ["doc_id", "node", "text_key", "bands"])

    schema = "doc_id long, node binary, text_key long, bands array<long>"
    node = F.unhex(F.md5(F.col("text").cast("binary")))
    return docs.select("doc_id", node.alias("node"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, schema)


def _linked(pairs: DataFrame, texts: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """The (node, leader) pairs whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pa.array(similarity(batch.column(2), batch.column(3), rarity) >= threshold)
            yield batch.select(["node", "leader"]).filter(near)

    leaders = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.join(texts, "node").join(leaders, "leader").select("node", "leader", "text", "leader_text")
    return both.mapInArrow(verify, "node binary, leader binary")


def joining_pairs(
    texts: pa.Array, group: np.ndarray, part: np.ndarray, rarity: Rarity, threshold: float
) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all groups which similar texts connect.

    Texts of one group need no comparison, nor do those of one part where there are two.
    """
    data, at = text_buffers(texts)
    text, shingle, weight = weighted_shingles(data[at[0] : at[-1]], at - at[0], rarity)
    total = np.bincount(text, weight, len(texts))
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    known, place = np.unique(shingle, return_inverse=True)
    own, group, pairs = np.zeros(len(known)), group.copy(), []
    apart = part.min() != part.max()
    for i in range(len(texts) - 1):
        # No similarity exceeds the ratio of the two total weights.
        close = np.minimum(total, total[i]) >= (threshold - 1e-6) * np.maximum(total, total[i])
        wanted = close & (group != group[i]) & ~(apart & (part == part[i]))
        others = i + 1 + np.flatnonzero(wanted[i + 1 :])
        if not len(others):
            continue
        mine, rest = slice(first[i], first[i + 1]), slice(first[others[0]], first[others[-1] + 1])
        own[place[mine]] = weight[mine]
        shared = np.bincount(text[rest], np.minimum(own[place[rest]], weight[rest]), len(texts))[others]
        own[place[mine]] = 0
        for j in others[shared / np.maximum(total[i] + total[others] - shared, 1e-9) >= threshold]:
            if group[j] != group[i]:
                pairs.append((i, int(j)))
                group[group == group[j]] = group[i]
    return pairs


def _linked_in_blocks(members: DataFrame, texts: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """(node, leader) pairs that join the classes of ``members(bucket, node, class)`` within each bucket."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        column = lambda name: block[name].combine_chunks()
        group = np.unique(np.array(column("class").to_pylist(), object), return_inverse=True)[1]
        pairs = joining_pairs(column("text"), group, column("part").to_numpy(), rarity, threshold)
        a, b = (pa.array([pair[k] for pair in pairs], pa.int64()) for k in (0, 1))
        return pa.table({"node": column("node").take(a), "leader": column("node").take(b)})

    def parts(count: Column, length: Column) -> Column:
        return F.ceil(F.greatest(count / PART_TEXTS, length / PART_BYTES))

    # Texts of the bucket's largest class need to meet the rest, but not each other.
    members = stored(members.join(texts.select("node", F.octet_length("text").alias("length")), "node"))
    classes = members.groupBy("bucket", "class").agg(F.count("*").alias("count"), F.sum("length").alias("length"))
    sizes = classes.groupBy("bucket").agg(
        F.max(F.struct("count", "class", "length")).alias("bulk"),
        F.sum("count").alias("count"),
        F.sum("length").alias("total"),
    )
    whole = parts(F.col("count"), F.col("total")) == 1
    rest = parts(F.col("count") - F.col("bulk.count"), F.col("total") - F.col("bulk.length"))
    sizes = sizes.select(
        "bucket",
        F.when(~whole, F.col("bulk.class")).alias("bulk"),
        F.when(whole, 0).otherwise(parts(F.col("bulk.count"), F.col("bulk.length"))).alias("bulk_parts"),
        F.when(whole, 1).otherwise(rest).alias("rest_parts"),
    )
    place, bulk = F.xxhash64("node"), F.col("class").eqNullSafe(F.col("bulk"))
    part = F.when(bulk, F.col("rest_parts") + F.pmod(place, "bulk_parts")).otherwise(F.pmod(place, "rest_parts"))
    met = F.when(bulk, F.col("rest_parts")).otherwise(F.col("rest_parts") + F.col("bulk_parts"))
    dealt = members.join(sizes, "bucket").withColumn("part", part)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    block = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    dealt = dealt.select(block, "part", "node", "class").join(texts, "node")
    return dealt.groupBy("block").applyInArrow(compare, "node binary, leader binary")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, text_key, class_id) per document; a class is named after its smallest ``doc_id``.

    A class joins exact copies and texts of weighted similarity ``threshold`` or
    more, directly or through others. Words are runs of letters and digits and
    ignore ASCII case. Texts without any character but white space, null
    included, stand alone. ``text_key`` is ``xxhash64(text)``; repeated rows and
    several texts with one id get a row each, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    filled = docs.select("doc_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rarity = Rarity(filled)
    signed = _signed(filled, rarity).checkpoint()
    nodes = signed.groupBy("node", "text_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1")
    members = stored(buckets.join(shared, "bucket"))
    met = stored(members.groupBy("node").agg(F.sum("count").alias("met")))
    members = members.join(met, "node").select("bucket", "node", "met", F.col("node").alias("class"))

    wanted = KeySet(nodes.join(met, "node", "left_semi"), "text_key")

    @F.pandas_udf("boolean")
    def may_be_wanted(key: pd.Series) -> pd.Series:
        return pd.Series(wanted.has(key.to_numpy()))

    texts = (
        filled.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .where(may_be_wanted("text_key"))
        .withColumn("node", F.unhex(F.md5(F.col("text").cast("binary"))))
        .alias("t")
        .join(nodes.join(met, "node").select("node", "doc_id").alias("n"), F.expr("t.node = n.node and t.doc_id <=> n.doc_id"))
        .select("t.node", "text")
        .dropDuplicates(["node"])
        .checkpoint()
    )
    leaders = members.groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    tested = stored(members.join(leaders, "bucket").where("node <> leader"))
    links = stored(_linked(tested.select("node", "leader").distinct(), texts, rarity, threshold))
    # A leader has met all texts of its bucket; the others have yet to meet each other.
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    named = tested.select("bucket", "node").join(joined, "node", "left")
    named = stored(named.select("bucket", "node", F.coalesce("component", "node").alias("class")))
    several = named.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("class").alias("low"),
        F.max("class").alias("high"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("nodes"),
    )
    # Buckets of the same texts need one comparison.
    several = several.where("low <> high").groupBy("size", "nodes").agg(F.min("bucket").alias("bucket"))
    unmet = stored(named.join(several.select("bucket"), "bucket"))
    links = joined.select("node", F.col("component").alias("leader"))
    links = links.union(stored(_linked_in_blocks(unmet, texts, rarity, threshold)))
    classes = signed.groupBy("node").agg(F.min("doc_id").alias("class_id"))
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    joined = classes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("class_id").alias("class_id"))
    classes = joined.select("node", "component").join(smallest, "component").select("node", "class_id")
    alone = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return (
        signed.join(classes, "node")
        .select("doc_id", "text_key", "class_id")
        .union(alone.select("doc_id", F.xxhash64("text"), "doc_id"))
    )


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id stays, unchanged."""
    classes = near_duplicate_classes(docs, threshold)
    chosen = classes.where("doc_id <=> class_id").groupBy("class_id").agg(F.min("text_key").alias("text_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = F.expr("d.doc_id <=> c.class_id and d._text_key = c.text_key")
    kept = keyed.alias("d").join(chosen.alias("c"), same, "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
