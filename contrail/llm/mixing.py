"""Mix sources to target weights on a low-discrepancy schedule.

Every source's documents, in shuffled order, form one stream of words that is cut into blocks of
equal size. The mix is a row of slots; slot ``t`` has the van der Corput point of ``t``, and the
source whose share of the cumulative weights holds that point fills it. So each source's slots lie
evenly over the whole mix. A source's slots are ranked, and the n-th slot takes its n-th block,
starting over when the stream ends. The last slot takes only the words still due, so that each
source gives exactly its target, rounded down to whole words.

All steps are DataFrame expressions. A source may hold most documents: nothing gathers a source
in one task but its row of totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.shared import WORD, read, rows_of, running_total, stored, text_key, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 8192
SHARDS = 1024
# Slots written by one row when slots are counted out.
STRIDE = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources in code-point order, null last, get the weights in turn and share the total size by
    them. No target exceeds ``max_repeats`` times its source's size; what is over goes to the other
    sources by weight. With the sources sorted by how soon they reach that limit, those at the
    limit come first, so one pass over running sums finds the share of the others. The windows
    hold one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                   .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
                   .withColumn("limit", (F.col("source_size") * max_repeats).cast("double")))
    everything = Window.partitionBy(F.lit(1))
    ordered = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    shared = (totals.withColumn("per_weight", left / F.sum("weight").over(onward))
                    .withColumn("free", F.col("per_weight") * F.col("weight") <= F.col("limit")))
    first_free = F.first(F.when(F.col("free"), F.col("per_weight")), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(F.col("free"), first_free * F.col("weight")).otherwise(F.col("limit"))
    return shared.select("source", "source_size", F.least(target, F.col("limit")).alias("target"))


def placed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, source, size, shard, place)``; ``place`` is where a document starts in
    its source's shuffled stream of words."""
    sized = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                               F.col("source").cast("string").alias("source"),
                               word_count(F.col("text")).alias("size")), "mix-sizes")
    shuffled = (sized.withColumn("shuffle", F.xxhash64(F.lit("mix"), "doc_id", "text_key"))
                     .withColumn("shard", F.pmod("shuffle", F.lit(SHARDS))))
    return running_total(shuffled, ["source"], "shard", ["shuffle", "doc_id", "text_key"], F.col("size"), "place").drop("shuffle")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, source, block, words)``: which block of which source fills each slot of the mix.

    ``words`` is how much of the block the slot takes. With 2**m points, the van der Corput point
    of slot ``t`` is ``t`` with its m bits reversed; points beyond the last source stay unused, so
    slot numbers have gaps.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    rounds = F.floor(F.col("due") / F.col("source_size"))
    rest = F.col("due") - F.col("rounds") * F.col("source_size")
    needs = (targets.where("source_size > 0")
                    .withColumn("due", F.floor(F.col("target") + F.lit(1e-6)).cast("long"))
                    .withColumn("blocks", blocks).withColumn("rounds", rounds).withColumn("rest", rest)
                    .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
                    .where("slots > 0"))
    everything = Window.partitionBy(F.lit(1))
    before = everything.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    spans = (needs.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
                  .withColumn("bits", F.greatest(F.lit(1), F.length(F.bin(F.sum("slots").over(everything) - 1)))))
    strides = spans.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(STRIDE).cast("long"))))
    last = F.least(F.col("from") + STRIDE, F.col("slots")) - 1
    points = (strides.repartition("source", "from")
                     .withColumn("turn", F.explode(F.sequence(F.col("from"), last)))
                     .withColumn("point", F.col("first") + F.col("turn")))
    reversed_bits = F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0")))
    slots = (points.withColumn("slot", F.conv(reversed_bits, 2, 10).cast("long"))
                   .withColumn("shard", F.floor(F.col("slot") / STRIDE)))
    ranked = running_total(slots, ["source"], "shard", ["slot"], F.lit(1).cast("long"), "rank")
    left = F.col("rest") - F.col("block") * block_words
    return (ranked.withColumn("block", F.col("rank") % F.col("blocks"))
                  .withColumn("words", F.when(F.floor(F.col("rank") / F.col("blocks")) < F.col("rounds"), F.lit(block_words))
                                        .otherwise(F.least(left, F.lit(block_words))).cast("long"))
                  .select("slot", "source", "block", "words"))


def mix(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces ``(slot, source, place, doc_id, text_key, first_word, words)``.

    A piece is a run of words of one document; the pieces of a slot, by ``place``, are its text.
    """
    end = F.col("place") + F.col("size")
    cut = (placed.where("size > 0")
                 .withColumn("block", F.explode(F.sequence(F.floor(F.col("place") / block_words),
                                                           F.floor((end - 1) / block_words)))))
    slots = schedule(targets, block_words).withColumnRenamed("source", "_source").withColumnRenamed("block", "_block")
    start = F.greatest(F.col("place"), F.col("block") * block_words)
    stop = F.least(end, F.col("block") * block_words + F.col("words"))
    return (cut.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
               .where(start < stop)
               .select("slot", "source", "place", "doc_id", "text_key",
                       (start - F.col("place")).alias("first_word"), (stop - start).alias("words")))


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, text_key, size, source, source_size, target, taken)`` per row of ``docs``.

    ``taken`` counts the words that the mix takes from a document, repeats included: at most
    ``max_repeats`` times its size. Null and empty texts have size 0 and give nothing. A null
    source is a source of its own. The order is a hash of id and text, so reruns agree.
    """
    placed = stored(placed_documents(docs), "mix-places")
    targets = stored(source_targets(placed, weights, max_repeats), "mix-targets")
    used = (mix(placed, targets, block_words).groupBy("source", "place").agg(F.sum("words").alias("words"))
            .select(F.col("source").alias("_source"), F.col("place").alias("_place"), "words"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("place") == F.col("_place")) & (F.col("size") > 0)
    totals = targets.withColumnRenamed("source", "_of")
    return (placed.join(used, same, "left").join(totals, F.col("source").eqNullSafe(F.col("_of")))
                  .select("doc_id", "text_key", "size", "source", "source_size", "target",
                          F.coalesce("words", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with the columns of ``docs``: one row for each time.

    A source's last document may be taken in part; its text then ends after the words due.
    """
    takes = (mixed_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("id"), "text_key")
                                .agg(F.sum("taken").alias("taken"), F.max("size").alias("size")))
    due = F.col("taken") - F.col("turn") * F.col("size")
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.concat_ws("", F.slice(words, F.lit(1), due.cast("int")))

    def repeat(rows: DataFrame) -> DataFrame:
        turns = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)
        text = F.when(due >= F.col("size"), F.col("doc.text")).otherwise(start)
        return rows.withColumn("turn", F.explode(turns)).withColumn("doc", F.col("doc").withField("text", text))

    return rows_of(docs, takes, repeat)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    return mixed_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
