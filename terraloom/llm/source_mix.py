"""Mixing sources to target weights by whole copies of their documents.

Every source gets a target number of words by its weight. A document then counts as often as its
source's target asks for: a whole number of times, and once more with a probability. Those
probabilities are rounded by the pivotal method: two documents are compared, and words' worth of
probability moves at random from one to the other until one of them is certain to be taken or
left. Each keeps its probability on average, while the words of the source stay what they were.

Documents are settled in groups of bounded size. The one that each group leaves open goes on to the next
level with those of other groups, until one is left of every source. The mix takes as many words of
that one as its probability is worth, a cut copy, so that the source meets its target to the word even
if its longest document is left. All of it is DataFrame and SQL functions; draws are hashes of the
documents, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.storage import keep

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Documents settled one after the other, and those that a task orders to form such groups.
GROUP, BUCKET = 256, 1024
# Sources that are sent to all tasks as a table; with more of them the join shuffles.
BROADCAST_SOURCES = 100_000

WORDS = "[^\\x20\\x09-\\x0D]++"

# One step of the pivotal method between the open document `held` and the next one: all of the
# mass that fits moves to one side. `draw` decides which side, so that both keep their mean.
_STEP = """
transform(array(named_struct(
    'a', acc.held, 'b', b, 'both', acc.held.mass + b.mass,
    'to_b', (xxhash64(acc.held.key, b.key, 7) & 9007199254740991) / 9007199254740992D
            * (least(acc.held.mass, b.size - b.mass) + least(acc.held.size - acc.held.mass, b.mass))
            < least(acc.held.size - acc.held.mass, b.mass))), s ->
  CASE WHEN s.to_b AND s.both <= s.b.size THEN {a_left}
       WHEN s.to_b THEN {b_taken}
       WHEN s.both <= s.a.size THEN {b_left}
       ELSE {a_taken} END)[0]
"""


def _unit(side: str, mass: str) -> str:
    return (f"named_struct('size', s.{side}.size, 'key', s.{side}.key, 'doc_id', s.{side}.doc_id, "
            f"'mass', {mass})")


def _outcome(settled: str, mass: str, held: str, rest: str) -> str:
    return (f"named_struct('held', {_unit(held, rest)}, "
            f"'done', array_append(acc.done, {_unit(settled, mass)}))")


_SETTLE = "aggregate(slice(units, 2, size(units)), named_struct('held', units[0], " \
    "'done', slice(units, 1, 0)), (acc, b) -> " + _STEP.format(
        a_left=_outcome("a", "0D", "b", "s.both"),
        b_taken=_outcome("b", "CAST(s.b.size AS double)", "a", "s.both - s.b.size"),
        b_left=_outcome("b", "0D", "a", "s.both"),
        a_taken=_outcome("a", "CAST(s.a.size AS double)", "b", "s.both - s.a.size")) + ")"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Words that the mix should take of each source: source, source_size, documents, target.

    `sizes` has source and size. Sources in code-point order, NULL last, have the weights in turn
    and share `share` times all words. No target exceeds `most` times its source; what a source
    cannot take goes to the others by weight.
    """
    listed = ", ".join(map(str, weights))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    # One row for each source from here on, however many documents there are.
    weighed = sources.selectExpr("*", f"element_at(array({listed}), CAST((row_number() OVER ("
                                      f"ORDER BY source NULLS LAST) - 1) % {len(weights)} AS int) + 1)"
                                      " AS weight", f"{most}D * source_size AS cap")
    # With sources in order of the level at which they are full, the level of the rest rises as
    # long as full ones are taken out, and falls after that: its highest value is the water line.
    order = "(ORDER BY cap / weight, source NULLS LAST ROWS BETWEEN {})"
    level = weighed.selectExpr(
        "*", f"({share}D * sum(source_size) OVER () - coalesce(sum(cap) OVER "
             f"{order.format('UNBOUNDED PRECEDING AND 1 PRECEDING')}, 0D)) / sum(weight) OVER "
             f"{order.format('CURRENT ROW AND UNBOUNDED FOLLOWING')} AS level")
    return level.selectExpr("source", "source_size", "documents",
                            "least(cap, weight * max(level) OVER ()) AS target")


def settle_copies(units: DataFrame) -> DataFrame:
    """Take or leave each unit so that every source keeps its mass.

    `units` has source, buckets, size, key, doc_id and mass, the words of the unit that count on
    average. The result has source, size, doc_id and extra: all words of the unit or none, and the
    words that are left over for one unit of each source.
    """
    done = []
    units = units.withColumn("bucket", F.expr("pmod(key, buckets)"))
    while True:
        # Buckets follow a hash of the document, and a bucket with many equal rows still gives
        # groups of bounded size.
        placed = units.selectExpr(
            "source", "bucket", "struct(size, key, doc_id, mass) AS unit",
            "(row_number() OVER (PARTITION BY source, bucket ORDER BY key, size, mass) - 1) "
            f"DIV {GROUP} AS place")
        groups = placed.groupBy("source", "bucket", "place").agg(
            F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        settled = keep(groups.select("source", "bucket", F.expr(_SETTLE).alias("s")))
        done.append(settled.select("source", F.explode("s.done").alias("unit")).selectExpr(
            "source", "unit.size", "unit.doc_id", "CAST(unit.mass AS long) AS extra"))
        units = settled.selectExpr("source", f"bucket DIV {GROUP // 4} AS bucket", "s.held.*")
        groups, sources = settled.agg(F.count("*"), F.count_distinct(
            F.struct("source"))).first()
        if groups == sources:
            break
    last = units.selectExpr("source", "size", "doc_id", "CAST(round(mass) AS long) AS extra")
    return reduce(DataFrame.union, done, last)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, text, source).

    Returns doc_id, source, size (words of the text), source_size, target, copies (whole ones) and
    taken, the words taken with repeats and a cut copy. NULL and empty texts have size 0 and are taken 0 words' worth. Rows with
    equal columns are separate documents. Other columns are ignored; a table without rows gives none.
    """
    sizes = keep(docs.selectExpr(
        "doc_id", "source", f"CAST(coalesce(regexp_count(text, r'{WORDS}'), 0) AS long) AS size",
        "xxhash64(doc_id, text) AS key"))
    targets = keep(source_targets(sizes, weights, share, most))
    few = targets.count() <= BROADCAST_SOURCES
    rates = targets.selectExpr(
        "source AS of", "source_size", "target", "documents DIV {} + 1 AS buckets".format(BUCKET),
        "if(source_size > 0, target / source_size, 0D) AS rate")
    rates = F.broadcast(rates) if few else rates
    same = F.expr("source <=> of")
    units = sizes.join(rates, same).selectExpr(
        "source", "buckets", "size", "key", "doc_id", "(rate - floor(rate)) * size AS mass")
    settled = settle_copies(units.where("mass > 0")).union(
        units.where("mass = 0").selectExpr("source", "size", "doc_id", "0L AS extra"))
    return settled.join(rates, same).selectExpr(
        "doc_id", "source", "size", "source_size", "target",
        "CAST(floor(rate) + int(extra = size AND size > 0) AS int) AS copies",
        "CAST(floor(rate) AS long) * size + extra AS taken")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of all documents of a folder."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
