"""Mixing of text sources to target weights, in whole with DataFrame operations.

The words of a source's documents, laid end to end, are packed into blocks of fixed length. The
target of a source says how many words of it the mix takes: whole rounds through all its blocks and
a part of one more round. The mix is put out in shards. First each shard's count of blocks from each source is drawn: the
draws of a source fall on shards at random, so counts are multinomial while totals stay exact. Then each shard's slots
for a source take the next stretch of its draws. Draw ``i`` of a round is the block that a pseudorandom
permutation of the source's blocks gives for ``i``, and blocks join the documents by their index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrspan.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
BLOCK = 512
SHARD_BLOCKS = 4096
#: Documents of a source whose positions one task sums up, and draws that one row unfolds into.
GROUP = 10_000
SPACE = r"[\x20\x09-\x0D]+"
#: No number below 2^43 is a multiple of all three, and its product with one fits 64 bits.
PRIMES = (524_287, 524_309, 524_341)
ODD = 393_215


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words to take of each source: ``source, number, source_size, target``.

    Sources in order of their names (code points, null last) have the ``weights`` in turn. They
    divide ``share`` times all words by weight; a target stops at twice its source's size, and the
    others divide what is over. With sources in order of size per weight, those that are full come
    first, so that one running sum gives the level at which all fits. A source is one row here.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("full", F.col("source_size") * F.lit(MOST) / F.col("weight"))
    whole = Window.partitionBy()
    before = Window.orderBy("full", "number").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(whole) * share - F.coalesce(F.sum(F.col("source_size") * MOST).over(before), F.lit(0))
    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", rest / left)
    level = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(whole)
    target = F.least(F.coalesce(level * F.col("weight"), F.lit(0.0)), (F.col("source_size") * MOST).cast("double"))
    return sources.select("source", "number", "source_size", target.alias("target"))


def _placed(sizes: DataFrame) -> DataFrame:
    """Add ``at``, the number of words of the same source before each document. Positions are summed up
    in groups of documents and then over the groups, so that a large source is no single task."""
    groups = max(1, -(-sizes.count() // GROUP))
    sizes = sizes.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(groups)))
    totals = sizes.groupBy("number", "group").agg(F.sum("size").alias("total"))
    totals = totals.withColumn("before", F.sum("total").over(Window.partitionBy("number").orderBy("group")) - F.col("total"))
    own = Window.partitionBy("number", "group").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("at", F.sum("size").over(own) - F.col("size"))
    placed = placed.join(totals.drop("total"), ["number", "group"])
    return placed.withColumn("at", F.col("at") + F.col("before")).drop("group", "before")


def _let(value: Column, then) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def permuted(i: Column, n: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of 0 .. ``n`` - 1 that depends on ``keys``, applied to ``i``:
    multiplications by a prime that does not divide ``n``, in turn with scrambling of the numbers below
    the largest power of two. ``n`` is at least 1."""
    prime = F.coalesce(*[F.when(n % p != 0, F.lit(p)) for p in PRIMES])
    bits = F.length(F.bin(n)) - 1
    last = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    half = F.greatest(F.lit(1), F.ceil(bits / 2).cast("int"))
    scramble = lambda x: _let((x * ODD).bitwiseAND(last), lambda y: y.bitwiseXOR(F.call_function("shiftright", y, half)))
    for turn in range(4):
        moved = F.pmod(i * prime + F.pmod(F.xxhash64(*keys, F.lit(turn)), n), n)
        i = _let(moved, lambda x: F.when(x <= last, scramble(x)).otherwise(x))
    return i


def draw_blocks(targets: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Draws of the mix: ``shard, draw, number, round, block, words``. A draw takes the first ``words``
    words of a block; only the last of a source may take fewer than there are. A source's last
    block may be short and comes at the end of each round."""
    words = F.round("target").cast("long")
    size = F.col("source_size")
    draws = targets.where("source_size > 0").select(
        "number", "source_size", words.alias("taken"), F.floor(size / block).alias("whole"), F.ceil(size / block).alias("per_round")
    )
    rest = F.col("taken") % F.col("source_size")
    draws = draws.withColumn("draws", F.floor(F.col("taken") / F.col("source_size")) * F.col("per_round") + F.ceil(rest / block)).where("draws > 0")
    shards = F.greatest(F.lit(1).cast("long"), F.ceil(F.sum("draws").over(Window.partitionBy()) / SHARD_BLOCKS))
    draws = draws.withColumn("shards", shards)
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = draws.withColumn("part", F.explode(F.expr(f"sequence(0L, (draws - 1) div {GROUP})"))).repartition(tasks, "number", "part")
    fallen = parts.withColumn("draw", F.explode(F.expr(f"sequence(part * {GROUP}, least(draws, (part + 1) * {GROUP}) - 1)")))
    shard = F.pmod(F.xxhash64(F.lit(seed), "number", "draw"), F.col("shards"))
    counts = fallen.groupBy("number", shard.alias("shard")).agg(F.count("*").alias("slots"))
    counts = counts.withColumn("before", F.sum("slots").over(Window.partitionBy("number").orderBy("shard")) - F.col("slots"))
    counts = counts.repartition(tasks, "number", "shard").join(draws.drop("shards", "draws"), "number")
    draws = counts.withColumn("draw", F.explode(F.expr("sequence(before, before + slots - 1)")))
    draws = draws.withColumn("round", F.expr("draw div per_round")).withColumn("i", F.expr("draw % per_round"))
    index = F.when(F.col("i") < F.col("whole"), permuted(F.col("i"), F.greatest("whole", F.lit(1)), F.lit(seed), F.col("number"), F.col("round")))
    left = F.col("taken") - F.col("round") * F.col("source_size") - F.col("i") * block
    length = F.least(F.lit(block).cast("long"), F.col("source_size") - F.col("i") * block, left)
    return draws.select("shard", "draw", "number", "round", F.coalesce(index, "i").alias("block"), length.alias("words"))


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "source", size.alias("size"))


def _taken(docs: DataFrame, weights: tuple[int, ...], share: float, block: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their sources' targets, and the pieces of them that the mix takes."""
    sizes = stored(_sized(docs), "sizes")
    targets = stored(source_targets(sizes, weights, share), "targets")
    named = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = stored(_placed(named), "placed")
    blocks = placed.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")))
    start = F.greatest(F.col("at") - F.col("block") * block, F.lit(0))
    end = F.least(F.col("at") + F.col("size") - F.col("block") * block, F.lit(block))
    blocks = blocks.select("number", "source", "at", "doc_id", "text_key", "size", "block", start.alias("start"), end.alias("end"))
    # Draws unfold from a row per source, by which Spark would take them for small and broadcast them.
    pieces = blocks.join(draw_blocks(targets, block, seed).hint("merge"), ["number", "block"]).where("start < words")
    pieces = pieces.withColumn("n", F.least("end", "words") - F.col("start"))
    return placed, pieces.withColumn("first", F.col("start") + F.col("block") * block - F.col("at"))


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, size, source_size, target, taken``, and the first output ``shard``
    that holds words of it (null if none does).

    Sizes are words (runs of anything but space and 0x09-0x0D), none in a null text. Each source's
    taken words are its target, rounded; no document is taken more than twice. A null source is a
    source like others. Results depend on ids, texts and ``seed`` alone, so reruns agree; of equal rows any
    may be the one that is taken.
    """
    placed, pieces = _taken(docs, weights, share, block, seed)
    taken = pieces.groupBy("number", "at").agg(F.sum("n").alias("taken"), F.min("shard").alias("shard"))
    joined = placed.join(taken, (placed["number"] == taken["number"]) & (placed["at"] == taken["at"]) & (placed["size"] > 0), "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "shard")


def mixed_blocks(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """The mix as packed blocks, ready to be written by output shard: ``shard, source, draw, text``.

    A block's text holds up to ``block`` words, joined by spaces, of successive documents of one source. Within a shard, blocks in
    the order of a hash of ``draw`` and ``source`` are well mixed."""
    _, pieces = _taken(docs, weights, share, block, seed)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "source", "text").where("text IS NOT NULL")
    texts = texts.dropDuplicates(["id", "key", "source"]).withColumn("all", F.filter(F.split("text", SPACE), lambda x: x != "")).drop("text")
    parts = pieces.join(texts, pieces["doc_id"].eqNullSafe(texts["id"]) & (pieces["text_key"] == texts["key"]) & pieces["source"].eqNullSafe(texts["source"]))
    words = F.array_join(F.slice("all", (F.col("first") + 1).cast("int"), F.col("n").cast("int")), " ")
    parts = parts.select("shard", pieces["source"], "draw", "start", words.alias("words"))
    blocks = parts.groupBy("shard", "source", "draw").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"))
    return blocks.select("shard", "source", "draw", F.array_join("parts.words", " ").alias("text"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """The mix as documents with the columns of ``docs``: each text holds what the mix takes of it.

    A text that a round takes in whole stays as it is, otherwise the taken words are joined by spaces;
    two rounds follow each other on new lines. Documents of which nothing is taken are left out.
    ``n_chars``, if there is such a column, is the new length.
    """
    _, pieces = _taken(docs, weights, share, block, seed)
    piece = F.struct("first", "n")
    rounds = pieces.groupBy("number", "at", "doc_id", "text_key", "size", "round").agg(F.sort_array(F.collect_list(piece)).alias("pieces"), F.sum("n").alias("n"))
    rounds = rounds.withColumn("pieces", F.when(F.col("n") < F.col("size"), F.col("pieces")))
    # Of rows that are equal in id and text, each row's share goes to one of them.
    rounds = rounds.groupBy("doc_id", "text_key", "number", "at").agg(F.collect_list(F.struct("round", "pieces")).alias("rounds"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("number", "at"))
    rounds = rounds.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), nth.alias("nth"), F.sort_array("rounds").alias("rounds"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(0))))
    same = rows["id"].eqNullSafe(rounds["id"]) & (rows["key"] == rounds["key"]) & (rows["nth"] == rounds["nth"])
    mixed = rows.join(rounds, same).select("row", "rounds")
    words = F.filter(F.split(F.col("row.text"), SPACE), lambda x: x != "")
    cut = lambda pieces: F.array_join(F.flatten(F.transform(pieces, lambda p: F.slice(F.col("words"), (p["first"] + 1).cast("int"), p["n"].cast("int")))), " ")
    mixed = mixed.withColumn("words", F.when(F.exists("rounds", lambda r: r["pieces"].isNotNull()), words))
    text = F.array_join(F.transform("rounds", lambda r: F.when(r["pieces"].isNull(), F.col("row.text")).otherwise(cut(r["pieces"]))), "\n")
    mixed = mixed.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return mixed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
