"""Mixing sources to target weights with exact quotas, in shards that can be read in order.

Each source gets a target size in words. Its documents, in hashed order, form a stream that
starts again when it ends, and the stream up to the target is cut into blocks. A splitting
tree deals the blocks out: at each node, the number of each source's blocks that go to the
left half of the output shards is drawn from the multivariate hypergeometric distribution,
which is the distribution that one shuffle of all blocks would give. Within its source, a
permutation tells which blocks a shard draws, so shards never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 1_024
SHARD_BLOCKS = 4_096
_SLICES = 256
# Steps through a source's blocks; the second serves where the first divides their number.
_STEPS = (1_000_003, 999_983)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``source, source_size``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times the total size. No target exceeds ``most`` times its source's size; the excess
    goes to the others by weight. Sources fill up in the order of size per weight, so one
    pass over that order finds the level all others reach.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.lit(most) * F.col("source_size")
    by_room = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    levelled = sizes.withColumn("weight", weight).withColumn("full", full).withColumn("level", left / F.sum("weight").over(after))
    # The first source with room for its share sets the level for all after it.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))
    open_ = F.first(fits, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.withColumn(
        "target", F.least("full", F.coalesce(open_, F.lit(float("inf"))) * F.col("weight"))
    ).select("source", "source_size", "target")


def _drawn(total: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """A hypergeometric number: how many of ``marked`` blocks are among ``draws`` of ``total``.

    Inverts the distribution at ``chance`` (0 to 1), adding up probabilities outwards from
    the mode, each from its neighbour's; terms beyond 10 standard deviations are nil.
    """
    low, high = F.greatest(F.lit(0).cast("long"), draws + marked - total), F.least(draws, marked)
    mode = F.least(high, F.greatest(low, F.floor((draws + 1) * (marked + 1) / (total + 2))))
    reach = (F.sqrt(draws * marked / F.greatest(total, F.lit(1))) * 10 + 20).cast("long")

    def up(k: Column) -> Column:  # P(k + 1) / P(k)
        return (marked - k) * (draws - k) / ((k + 1.0) * (total - marked - draws + k + 1.0))

    # Steps 1, 2, … go up from the mode, -1, -2, … down; each side starts anew from 1.
    steps = F.concat(F.sequence(F.lit(0).cast("long"), F.least(reach, high - mode)),
                     F.when(mode > low, F.sequence(F.lit(-1).cast("long"), -F.least(reach, mode - low))).otherwise(F.array().cast("array<long>")))

    def term(s: Column, i: Column) -> Column:
        k = mode + i
        return F.when(i == 0, F.lit(1.0)).when(i > 0, s * up(k - 1)).when(i == -1, 1 / up(k)).otherwise(s / up(k))

    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
    whole = F.aggregate(steps, start, lambda s, i: F.struct(term(s["p"], i).alias("p"), (s["sum"] + term(s["p"], i)).alias("sum")))["sum"]
    seek = F.struct(F.lit(1.0).alias("p"), (chance * whole).alias("left"), mode.alias("k"), F.lit(False).alias("done"))
    return F.aggregate(
        steps, seek,
        lambda s, i: F.when(s["done"], s).otherwise(F.struct(
            term(s["p"], i).alias("p"), (s["left"] - term(s["p"], i)).alias("left"), (mode + i).alias("k"),
            (s["left"] <= term(s["p"], i)).alias("done"))),
    )["k"]


def shard_quotas(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``source, shard, first, quota``: how many of each source's ``blocks`` go to each shard.

    Shards get equal numbers of blocks, but for one. Each level of the tree halves the
    shards of every node. Within a node the sources draw in turn, which makes the draw
    multivariate; ``first`` is where the shard starts in its source's permuted blocks.
    """
    total = F.sum("blocks").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    nodes = blocks.select("source", F.col("blocks").alias("quota"), total.alias("all"), F.lit(0).alias("low"), F.lit(shards).alias("high"))
    nodes = nodes.groupBy("all", "low", "high").agg(F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("quotas"))
    edge = lambda s: F.expr(f"cast(all * {s} div {shards} as long)")
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.withColumn("mid", F.expr("(low + high + 1) div 2").cast("int")).withColumn("begin", edge("low"))
        nodes = nodes.withColumn("size", edge("high") - F.col("begin")).withColumn("draws", edge("mid") - F.col("begin"))
        state = F.struct(F.col("size").alias("size"), F.col("draws").alias("draws"), F.array().cast("array<long>").alias("left"))

        def draw(s: Column, q: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), "low", "high", q["source"]), F.lit(1 << 52)) / float(1 << 52)
            k = _drawn(s["size"], q["quota"], s["draws"], chance)
            # The draw is worked out once and unpacked.
            return F.transform(F.array(k), lambda k: F.struct(
                (s["size"] - q["quota"]).alias("size"), (s["draws"] - k).alias("draws"), F.concat(s["left"], F.array(k)).alias("left")))[0]

        nodes = nodes.withColumn("left", F.aggregate("quotas", state, draw)["left"])
        split = lambda part: F.zip_with("quotas", "left", lambda q, k: F.struct(q["source"].alias("source"), part(q["quota"], k).alias("quota")))
        left = F.struct(F.col("low").alias("low"), F.col("mid").alias("high"), split(lambda q, k: k).alias("quotas"))
        right = F.struct(F.col("mid").alias("low"), F.col("high").alias("high"), split(lambda q, k: q - k).alias("quotas"))
        halves = nodes.select("all", F.explode(F.array(left, right)).alias("n")).select("all", "n.*")
        nodes = halves.filter("low < high").checkpoint()
    leaves = nodes.select(F.col("low").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*").filter("quota > 0")
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return leaves.withColumn("first", F.coalesce(F.sum("quota").over(before), F.lit(0).cast("long")))


def place_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, slice, number, size, source_size, target, begin``, one row per row.

    ``begin`` is where the document starts in its source's stream. Sources are numbered in
    slices of the hash order, so that none is sorted in one task.
    """
    turn = F.xxhash64(F.lit(seed), "doc_id")
    docs = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), turn.alias("turn")).withColumn(
        "slice", F.pmod("turn", F.lit(_SLICES)).cast("int")
    )
    inside = Window.partitionBy("source", "slice").orderBy("turn", "doc_id")
    docs = docs.withColumn("number", F.row_number().over(inside)).withColumn(
        "ahead", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    ).checkpoint()
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    upto = Window.partitionBy("source").orderBy("slice")
    starts = slices.withColumn("start", F.sum("words").over(upto) - F.col("words"))
    known = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("slice").alias("in_slice"), "start", "source_size", "target"
    )
    return docs.join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in_slice"))).select(
        "doc_id", "source", "slice", "number", "size", "source_size", "target", (F.col("start") + F.col("ahead")).alias("begin")
    )


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents, and the documents that it leaves out.

    Columns: those of ``place_documents``, then ``shard``, ``position`` in the shard,
    ``first_word`` and ``words`` of the piece; a document without a piece has one row with
    null ``shard`` and 0 ``words``. A source's pieces add up to its target, rounded down.

    Null and empty texts have no words and are never drawn. A null source is a source of
    its own. Repeated rows are documents of their own. The same input gives the same mix.
    """
    placed = place_documents(documents, seed).checkpoint()
    wanted = F.floor("target").cast("long")
    blocks = placed.select("source", F.expr(f"(cast(floor(target) as long) + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}").alias("blocks")).distinct()
    blocks = blocks.checkpoint()
    shards = (blocks.agg(F.sum("blocks")).first()[0] or 0) // SHARD_BLOCKS + 1
    quotas = shard_quotas(blocks, shards, seed)
    ranges = quotas.withColumn("chunk", F.explode(F.expr(f"sequence(first div {BLOCK_WORDS}, (first + quota - 1) div {BLOCK_WORDS})")))
    ranges = ranges.select(F.col("source").alias("of"), "chunk", "shard", "first", "quota")

    reached = (F.col("size") > 0) & (F.col("begin") < wanted)
    turns = F.expr("sequence(0L, (cast(floor(target) as long) - 1 - begin) div source_size)")
    runs = placed.filter(reached).withColumn("again", F.explode(turns)).withColumn("low", F.col("begin") + F.col("again") * F.col("source_size"))
    runs = runs.withColumn("high", F.least(F.col("low") + F.col("size"), wanted))
    pieces = runs.withColumn("block", F.explode(F.expr(f"sequence(low div {BLOCK_WORDS}, (high - 1) div {BLOCK_WORDS})")))
    edge = F.col("block") * BLOCK_WORDS
    n = F.expr(f"(cast(floor(target) as long) + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}")
    step = F.when(n % _STEPS[0] == 0, F.lit(_STEPS[1])).otherwise(F.lit(_STEPS[0]))
    pieces = (
        pieces.withColumn("first_word", F.greatest("low", edge) - F.col("low"))
        .withColumn("words", F.least("high", edge + BLOCK_WORDS) - F.greatest("low", edge))
        .withColumn("place", F.col("block") * step % n)
        .withColumn("in_chunk", F.expr(f"place div {BLOCK_WORDS}"))
    )
    # Only what a shard draws is in the mix.
    drawn = pieces.join(
        ranges,
        F.col("source").eqNullSafe(F.col("of")) & (F.col("in_chunk") == F.col("chunk"))
        & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("first") + F.col("quota")),
    )
    local = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "doc_id", "number", "low", "block"), "doc_id", "number", "block")
    drawn = drawn.withColumn("position", F.row_number().over(local)).select(*placed.columns, "shard", "position", "first_word", "words")
    left_out = placed.filter(~reached).withColumn("words", F.lit(0).cast("long"))
    return drawn.unionByName(left_out, allowMissingColumns=True)


def taken_words(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document, and the ``shards`` that
    draw on it."""
    keys = ["doc_id", "source", "slice", "number", "size", "source_size", "target"]
    drawn = F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")
    return mix_sources(documents, seed).groupBy(*keys).agg(*drawn).select(
        "doc_id", "size", "source_size", "target", "taken", "shards"
    )


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the mix draws on, with all their columns and ``draws``.

    ``draws`` lists the pieces: shard, position in it, first word and number of words.
    Documents with a null id count towards their source but are not returned.
    """
    piece = F.struct("shard", "position", "first_word", "words")
    draws = mix_sources(documents, seed).filter("words > 0").groupBy(F.col("doc_id").alias("_drawn")).agg(
        F.sort_array(F.collect_list(piece)).alias("draws")
    )
    return documents.drop("draws").join(draws, F.col("doc_id") == F.col("_drawn")).drop("_drawn")


def document_mix(spark, data_dir: str) -> DataFrame:
    """How many words of each of ``documents`` the mix of all sources takes."""
    return taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
