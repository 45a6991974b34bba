"""Groups of documents whose texts are nearly the same.

Two texts belong together when the weighted Jaccard similarity of their five-word shingles reaches a
threshold. A shingle weighs its count in the text times its rarity in the whole corpus, so shared
boilerplate counts less than shared prose.

Candidates come from consistent weighted sampling: each text draws ``BANDS * BAND_ROWS`` samples such
that two texts agree on a sample with probability equal to their weighted similarity. Texts that agree
on all samples of a band share a bucket. Each bucket is first compared with its most connected member, the
likely original, which settles most real groups in one step however large they are. In buckets that still
hold several groups, every two members of different groups are compared: as pairs when the bucket is small, else
block by block, so that no task holds a whole family. Every link is verified on the whole texts, and
links are closed into connected groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointclust.llm.heavy_keys import heavy_keys, spread_join
from pointclust.llm.tables import saved
from pointclust.llm.word_hashes import Words, mix, within, words_of

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 12, 4
RARITY_BUCKETS = 1 << 16
#: A shingle found in at most this share of all documents has full weight.
RARE_SHARE = 0.001
#: A bucket of at most so many texts is compared as pairs; a larger one in blocks.
SMALL_BUCKET = 32
#: About so many texts make a block.
BLOCK_TEXTS = 256
#: Up to so many candidates the texts are picked out by a broadcast table of ids.
BROADCAST_IDS = 2_000_000
_ID_BITS = 44
_DRAWS = 1 << 16


def _uniform(salt: int) -> np.ndarray:
    return ((mix(np.arange(1, _DRAWS + 1, dtype=np.uint64) * np.uint64(2 * salt + 1)) >> np.uint64(11)) + 0.5) / (1 << 53)


#: Random draws of the sampling scheme, looked up by shingle: the step r and ln c follow Gamma(2, 1), beta is uniform.
_STEP = (-np.log(_uniform(11) * _uniform(12))).astype(np.float32)
_LOG_C = np.log(-np.log(_uniform(13) * _uniform(14))).astype(np.float32)
_BETA = _uniform(15).astype(np.float32)
_SAMPLERS = mix(np.arange(101, 101 + BANDS * BAND_ROWS, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a run: (text number, shingle id, count), by text and id.

    A text of one to four words has one shingle, all its words.
    """
    h, bounds, counts = words.hashes, words.bounds, words.counts
    at = within(bounds, SHINGLE_WORDS)
    text_of = np.repeat(np.arange(len(counts)), counts)
    ids = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        ids = ids * np.uint64(0x100000001B3) + h[at + k]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.array([np.bitwise_xor.reduce(mix(h[bounds[i]:bounds[i + 1]] + np.arange(counts[i], dtype=np.uint64)))
                      for i in short], dtype=np.uint64)
    keys = (np.concatenate((text_of[at], short)).astype(np.uint64) << np.uint64(_ID_BITS)) | (
        mix(np.concatenate((ids, whole))) >> np.uint64(64 - _ID_BITS))
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), times


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by the share of documents that have it: 1 if all do, rising with the share's logarithm to 2 at ``RARE_SHARE``.

    Shingles are counted over all documents in ``RARITY_BUCKETS`` hashed counters, so the table has one size for any
    corpus. What rare shingles add to every counter is taken off as the median counter; what remains is due to frequent
    ones. So weights depend on shares alone and don't fade as the corpus grows. The narrow range keeps the few words in
    which large groups of near copies differ from outweighing all that they share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(RARITY_BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for words in words_of(batch.column("text")):
                _, ids, _ = _shingles(words)
                seen += np.bincount((ids & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64), minlength=RARITY_BUCKETS)
            texts += len(batch)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], texts))], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    texts = max(int(counts.n[counts.bucket < 0].sum()), 1)
    have = np.zeros(RARITY_BUCKETS)
    have[counts.bucket[counts.bucket >= 0]] = counts.n[counts.bucket >= 0]
    share = np.clip((have - np.median(have)) / texts, RARE_SHARE, 1)
    return (1 + np.log(share) / np.log(RARE_SHARE)).astype(np.float32)


def _samples(text_of: np.ndarray, ids: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Consistent weighted samples, one row per text: the chosen shingle and weight step, as 32 bits."""
    out = np.zeros((texts, len(_SAMPLERS)), dtype=np.uint32)
    if not len(ids):
        return out
    starts = np.flatnonzero(np.concatenate(([True], text_of[1:] != text_of[:-1])))
    spread, log_weight = mix(ids), np.log(weights).astype(np.float32)
    for j, sampler in enumerate(_SAMPLERS):
        turned = spread * sampler
        draw = turned >> np.uint64(48)
        step = _STEP[draw]
        level = np.floor(log_weight / step + _BETA[draw])
        cost = _LOG_C[draw] - step * (level - _BETA[draw] + 1)
        order = (cost + np.float32(100)).view(np.uint32).astype(np.uint64) << np.uint64(32)
        name = (turned ^ (level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
        out[text_of[starts], j] = np.minimum.reduceat(order | name, starts).astype(np.uint32)
    return out


def _sketcher(rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                texts = len(words.counts)
                text_of, ids, times = _shingles(words)
                samples = _samples(text_of, ids, times * rarity[ids & np.uint64(RARITY_BUCKETS - 1)], texts)
                bands = np.zeros((texts, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for r in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(31) + samples[:, r::BAND_ROWS])
                place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], words.counts).astype(np.uint64)
                content = []
                for salt in (1, 2):
                    total = np.zeros(len(place) + 1, dtype=np.uint64)
                    np.cumsum(mix(words.hashes * np.uint64(2 * salt + 1) + mix(place + np.uint64(salt << 40))), out=total[1:])
                    content.append((total[words.bounds[1:]] - total[words.bounds[:-1]]).view(np.int64))
                lists = lambda m, kind: pa.ListArray.from_arrays(
                    pa.array(np.arange(texts + 1) * m.shape[1], pa.int32()), pa.array(m.view(kind).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, texts), pa.array(words.counts), *map(pa.array, content),
                     lists(bands, np.int64), lists(samples, np.int32)],
                    ["doc_id", "n_words", "content", "content2", "bands", "samples"])
    return sketch


def _weighed(column: pa.Array | pa.ChunkedArray, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles of each text and their weights."""
    for words in words_of(column):
        text_of, ids, times = _shingles(words)
        ends = np.searchsorted(text_of, np.arange(len(words.counts) + 1))
        weights = times * rarity[ids & np.uint64(RARITY_BUCKETS - 1)]
        yield from ((ids[a:b], weights[a:b]) for a, b in zip(ends, ends[1:]))


def _similar(rarity: np.ndarray, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose weighted Jaccard similarity reaches the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (a, wa), (b, wb) in zip(_weighed(batch.column("text_a"), rarity), _weighed(batch.column("text_b"), rarity)):
                _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                both = np.minimum(wa[at], wb[bt]).sum()
                keep.append(bool(both >= similarity * (wa.sum() + wb.sum() - both)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The pairs (a, b) that are similar. Pairs whose samples agree far too rarely for the threshold
    are left out before any text moves; the rest are verified on the texts. A text in many pairs, like the
    hub of a large family, is copied to several tasks."""
    total = BANDS * BAND_ROWS
    least = int(total * similarity - 4 * (total * similarity * (1 - similarity)) ** 0.5)
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("samples").alias(f"samples_{c}"))
    agree = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
    pairs = saved(pairs.distinct())
    heavy = {c: heavy_keys(pairs, c) for c in ("a", "b")}
    both = lambda rows, table: spread_join(spread_join(rows, table("a"), "a", "b", heavy["a"]), table("b"), "b", "a", heavy["b"])
    close = both(pairs, side).where(agree >= least).select("a", "b")
    text = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return both(close, text).select("a", "b", "text_a", "text_b").mapInArrow(
        _similar(rarity, similarity), "a long, b long")


def connected_groups(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document that has a link; class_id is the smallest id it is connected to.

    Each pass gives a document the smallest label among its neighbours, then that label's own label,
    so long chains shorten fast. It ends when no link joins two labels.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    while True:
        of = lambda name, value: labels.select(F.col("a").alias(name), F.col("label").alias(value))
        lower = both.join(of("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        stepped = labels.join(lower, "a").select("a", "label", F.least("label", "near").alias("near"))
        after = saved(stepped.join(of("near", "root"), "near").select("a", "label", F.least("near", "root").alias("next")))
        if after.where("next < label").isEmpty():
            return labels.select(F.col("a").alias("doc_id"), F.col("label").alias("class_id"))
        labels = after.select("a", F.col("next").alias("label"))


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` as ``connected_groups`` gave them, after further links.

    Only groups that a new link joins, each as one node, are connected anew; earlier links aren't read again.
    """
    of = lambda c: groups.select(F.col("doc_id").alias(c), F.col("class_id").alias(f"class_{c}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).where("a <> b")
    joined = connected_groups(between)
    moved = joined.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("next"))
    known = groups.join(moved, "class_id", "left").select("doc_id", F.coalesce("next", "class_id").alias("class_id"))
    return saved(known.union(joined.join(groups, "doc_id", "left_anti")))


def _shared(members: DataFrame, heavy: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one text, with the bucket's size and hub: the member with
    most company over all buckets."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    company = saved(spread_join(members, sizes, "bucket", "doc_id", heavy))
    known = company.groupBy("doc_id").agg(F.sum("members").alias("company"))
    hubs = company.join(known, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("doc_id")).alias("minus_id"))).alias("top"))
    return saved(spread_join(company, hubs.select("bucket", (-F.col("top.minus_id")).alias("hub")), "bucket", "doc_id", heavy))


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _across(members: DataFrame) -> DataFrame:
    """All pairs of different classes in the same small bucket."""
    other = members.select("bucket", F.col("doc_id").alias("other"), F.col("class_id").alias("other_class"))
    return members.join(other, "bucket").where("doc_id < other and class_id <> other_class").select(*_pair("doc_id", "other"))


def _block_links(rarity: np.ndarray, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links between the texts of two blocks, or within one, that join all groups with a similar pair.

    Every text is compared with all texts of other groups; groups that a link has joined count as one from then on.
    """

    def compare(pair: pa.Table) -> pa.Table:
        ids, group, block = (pair.column(c).to_numpy() for c in ("doc_id", "class_id", "block"))
        group = group.copy()
        weighed = list(_weighed(pair.column("text"), rarity))
        total = np.array([w.sum() for _, w in weighed])
        right = np.flatnonzero(block == pair.column("high")[0].as_py())
        left = np.flatnonzero(block == pair.column("low")[0].as_py())
        links = []
        if len(left) and len(right):
            names, column = np.unique(np.concatenate([weighed[i][0] for i in right]), return_inverse=True)
            weights = np.concatenate([weighed[i][1] for i in right])
            starts = np.cumsum([0, *(len(weighed[i][0]) for i in right[:-1])])
            for i in left:
                if (group[right] == group[i]).all():
                    continue
                own = np.zeros(len(names))
                _, at, place = np.intersect1d(names, weighed[i][0], assume_unique=True, return_indices=True)
                own[at] = weighed[i][1][place]
                both = np.add.reduceat(np.minimum(own[column], weights), starts)
                for j in right[both >= similarity * (total[i] + total[right] - both)]:
                    if group[j] != group[i]:
                        links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                        group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _within_families(members: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Links (a, b) between different groups of each family, the members of large buckets with one hub.

    Members in the hub's group are one group already, so they are only compared with the others. Both sides are dealt
    into blocks of about ``BLOCK_TEXTS``, and each two blocks to compare are one small task.
    """
    # Each family's row is copied for every part of its members, so that a family holding much of the table is joined in many tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SMALL_BUCKET)).cast("int")
    members = saved(members.select(F.col("hub").alias("family"), "doc_id", "class_id").distinct().withColumn("part", part))
    each_part = F.explode(F.sequence(F.lit(0), F.lit(SMALL_BUCKET - 1))).alias("part")
    hubs = members.where("doc_id = family").select("family", F.col("class_id").alias("hub_class"), each_part)
    sided = saved(members.join(hubs, ["family", "part"]).withColumn("apart", F.col("class_id") != F.col("hub_class")).drop("hub_class"))
    blocks = lambda side: F.ceil(F.count(F.when(side, 1)) / BLOCK_TEXTS).cast("int")
    sizes = sided.groupBy("family").agg(blocks(F.col("apart")).alias("others"), blocks(~F.col("apart")).alias("near"))
    turn = F.xxhash64("doc_id", F.lit("block"))
    block = F.when(F.col("apart"), F.pmod(turn, "others")).otherwise(F.col("others") + F.pmod(turn, "near")).cast("int")
    facing = F.when(F.col("apart"), F.col("others") + F.col("near")).otherwise(F.col("others"))
    dealt = sided.join(sizes.select("*", each_part), ["family", "part"]).where("others > 0").withColumn("block", block).join(texts.select("doc_id", "text"), "doc_id")
    pairs = dealt.select("family", "doc_id", "class_id", "text", "block", F.explode(F.sequence(F.lit(0), facing - 1)).alias("other")).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "class_id", "text")
    return pairs.groupBy("family", "low", "high").applyInArrow(_block_links(rarity, similarity), "a long, b long")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id, class_size, is_copy) per row of ``docs``; class_id is the smallest id in its group.

    Letter case, punctuation and white space don't count. ``is_copy`` tells texts with the same words
    as their group's first one. Texts without a word (NULL, empty, symbols only) are like no other
    text and form a class each. Repeated rows give repeated rows, in one class; rows without an id
    get a NULL class. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.lower(text).alias("text"))
    rarity = shingle_rarity(docs)
    rows = saved(docs.mapInArrow(_sketcher(rarity), "doc_id long, n_words long, content long, content2 long, "
                                                    "bands array<long>, samples array<int>"))
    content = ["content", "content2", "n_words"]
    sketches = saved(rows.where("n_words > 0 and doc_id is not null").groupBy(*content).agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("samples").alias("samples")))
    members = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    heavy = heavy_keys(members, "bucket")
    members = _shared(members, heavy)
    candidates = saved(members.select("doc_id").distinct())
    # A candidate id takes some tens of bytes in a broadcast table; beyond the limit the texts are shuffled once.
    wanted = F.broadcast(candidates) if candidates.count() <= BROADCAST_IDS else candidates
    texts = saved(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    samples = saved(sketches.select("doc_id", "samples").join(wanted, "doc_id", "left_semi"))
    groups = connected_groups(saved(_links(members.where("doc_id <> hub").select(*_pair("doc_id", "hub")), samples, texts, rarity, similarity)))
    placed = members.join(groups, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    left = saved(spread_join(placed, mixed.select("bucket"), "bucket", "doc_id", heavy))
    small, large = left.where(F.col("members") <= SMALL_BUCKET), left.where(F.col("members") > SMALL_BUCKET)
    found = saved(_links(_across(small), samples, texts, rarity, similarity).union(_within_families(large, texts, rarity, similarity)))
    if not found.isEmpty():
        groups = joined_groups(groups, found)
    first = sketches.select(*content, F.col("doc_id").alias("first_id")).join(
        groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").withColumn("class_id", F.coalesce("class_id", "first_id"))
    classed = saved(rows.select("doc_id", *content).join(first, content, "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce(F.col("first_id") == F.col("class_id"), F.lit(True)).alias("is_copy")))
    sizes = classed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return spread_join(classed, sizes, "class_id", "doc_id", heavy_keys(classed, "class_id"), "left").select(
        "doc_id", "class_id", "class_size", "is_copy")


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each group of near copies, the one with the smallest id; rows without an id all stay."""
    classes = near_duplicate_classes(docs, text, key)
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias(key)).distinct()
    own = F.coalesce(F.col(key).cast("long"), -1 - F.monotonically_increasing_id())
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.join(copies, key, "left_anti").select(row, own.alias("own")).dropDuplicates(["own"]).select("row.*")
