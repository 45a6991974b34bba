"""Mixing documents of many sources to target weights.

Each source gets a share of the words. A source whose target exceeds its own size is repeated in whole
epochs first; the rest of its target is drawn without replacement by weighted random keys: a document's
key is an exponential draw divided by its quality weight, and the smallest keys are taken until the
word budget is reached.

No source is ever sorted as a whole. Keys fall into ``SLOTS`` ranges; word sums per source and range
show in which range the budget ends, and only that range's rows are put in order to find the last key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pointclust.llm.tables import saved, word_count

SLOTS = 1 << 12
LEAST_QUALITY = 0.5


def text_quality(length: Column, size: Column) -> Column:
    """1 for texts whose words have a usual mean length, ``LEAST_QUALITY`` for others and empty ones."""
    mean = length / F.when(size > 0, size)
    return F.when(mean.between(3, 12), F.lit(1.0)).otherwise(F.lit(LEAST_QUALITY))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources by code point, NULL last, take the weights in turn and share all words by weight. No
    target exceeds ``most_epochs`` times its source; what is cut off is shared again by weight.
    The common level of all sources below their limit is the highest one reached when
    sources are closed in the order of limit per weight.
    """
    by_name, everywhere = W.orderBy(F.col("source").asc_nulls_last()), W.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    closing = W.orderBy("closes", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(closing), F.lit(0.0))
    total = lambda c: F.sum(c).over(everywhere)
    level = (total("source_size") - earlier("most")) / (total("weight") - earlier("weight"))
    return (sizes.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(most_epochs))
            .withColumn("closes", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("target", F.least(F.max("level").over(everywhere) * F.col("weight"), "most"))
            .select("source", "source_size", "target"))


def _by_source(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts about sources to rows; NULL is a source like any other."""
    facts = facts.withColumnRenamed("source", "of_source")
    return rows.join(facts, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def _drawn(docs: DataFrame, text: str, source: str, key: str, seed: int) -> DataFrame:
    """Size, random key and range of keys of every row, next to what ``docs`` has in ``row``."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key).cast("string")), 11) + 0.5) / float(1 << 53)
    sized = docs.select("row", F.col(source).alias("source"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"),
                        draw.alias("draw"), word_count(F.col(text)).alias("size"), F.length(text).alias("length"))
    keyed = sized.select("row", "source", "id", "size", (-F.log("draw") / text_quality(F.col("length"), F.col("size"))).alias("key"))
    return keyed.withColumn("slot", ((1 - F.exp(F.col("key") * -LEAST_QUALITY)) * SLOTS).cast("int"))


def mixing_rules(drawn: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """One row per source: size, target, whole epochs, and the last key of the part taken once more."""
    slots = saved(drawn.groupBy("source", "slot").agg(F.sum("size").alias("words")))
    targets = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = saved(targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    in_order = W.partitionBy("source").orderBy("slot").rowsBetween(W.unboundedPreceding, W.currentRow)
    last = (_by_source(slots.withColumn("upto", F.sum("words").over(in_order)), targets)
            .where("upto > budget and upto - words <= budget and words > 0")
            .select("source", F.col("slot").alias("last_slot"), (F.col("budget") - F.col("upto") + F.col("words")).alias("left")))
    by_key = W.partitionBy("source").orderBy("key", "id").rowsBetween(W.unboundedPreceding, W.currentRow)
    edge = (_by_source(drawn, last).where("slot = last_slot")
            .withColumn("upto", F.sum("size").over(by_key)).where("2 * upto - size <= 2 * left")
            .groupBy("source").agg(F.max(F.struct("key", "id")).alias("cut")))
    return saved(_by_source(_by_source(targets, last, "left"), edge, "left").select(
        "source", "source_size", "target", "epochs", "last_slot", "cut"))


def _taken(drawn: DataFrame, rules: DataFrame) -> DataFrame:
    again = F.coalesce((F.col("slot") < F.col("last_slot"))
                       | ((F.col("slot") == F.col("last_slot")) & (F.struct("key", "id") <= F.col("cut"))), F.lit(False))
    size = rules.agg(F.sum(64 + F.coalesce(F.octet_length("source"), F.lit(0)))).first()[0] or 0
    return _by_source(drawn, F.broadcast(rules) if size < 8 << 20 else rules, "left").select(
        "row.*", "size", "source_size", "target", (F.col("epochs") + again.cast("int")).cast("int").alias("copies"))


def mix_decisions(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """What ``mix_sources`` decides, without the documents: key, size, source_size, target and copies."""
    drawn = saved(_drawn(docs.select(F.struct(key).alias("row"), key, source, text), text, source, key, seed))
    return _taken(drawn, mixing_rules(drawn, **options))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """``docs`` with how often the mix takes each document, in the columns size (its words),
    source_size, target (words wanted of its source) and copies.

    Columns of these names are replaced; all others pass through. NULL is a source of its own. Empty and
    NULL texts have size 0 and use up no budget. Rows that repeat an id share its key, so they
    are taken or left together. The same input gives the same mix. Each source ends within one
    document of its target: the document that crosses the budget is taken if that comes nearer.
    ``options`` are the weights and the most epochs of ``mixing_rules``.
    """
    made = ["size", "source_size", "target", "copies"]
    row = F.struct(*[docs[c] for c in docs.columns if c not in made]).alias("row")
    rows = _drawn(docs.select(row, F.col(key).alias("_key"), F.col(source).alias("_source"), F.col(text).alias("_text")),
                  "_text", "_source", "_key", seed)
    return _taken(rows, mixing_rules(saved(rows.drop("row")), **options))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each row of a mix as often as it is taken."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")
