"""Pairs of treated and untreated rows with nearly equal scores, no person in two pairs.

Scores are measured in calipers, the largest difference allowed, and cut into buckets one caliper
wide. Within a bucket everyone fits everyone, so the n-th treated row meets the n-th control. What
is left over meets the neighbouring bucket, nearest to the common border first. Ranks are counted
over ranges of rows in parallel; no bucket has to fit into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import work_dir

#: Buckets a caliper in the first pass, which pairs most rows with much closer ones than allowed.
FINE = 8


def _ranked(rows: DataFrame, place: Column, order: Column) -> DataFrame:
    """``rows`` with their ``place`` and their ``rank`` by ``order`` among those of their side there."""
    side = ["place", "treated"]
    ranged = (rows.withColumn("place", place).withColumn("order", order).repartitionByRange(*side, "order", "key")
              .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    # A side of a place is one stretch of the ranges, so there are no more counts than ranges and sides.
    earlier = F.sum("count").over(Window.partitionBy(*side).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy(*side, "part").count().select(*side, "part", F.coalesce(earlier, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*side, "part").orderBy("order", "key"))
    return ranged.withColumn("within", within).join(F.broadcast(starts), [*side, "part"]).withColumn("rank", F.col("start") + F.col("within"))


def _pair_up(rows: DataFrame, place: Column, order: Column) -> tuple[DataFrame, DataFrame]:
    """Pairs (treated, control) of equal rank in the same place, and the rows left over."""
    row = F.struct(*rows.columns)
    met = _ranked(rows, place, order).groupBy("place", "rank").agg(
        F.max(F.when(F.col("treated"), row)).alias("treated"), F.max(F.when(~F.col("treated"), row)).alias("control"))
    near = F.coalesce(F.abs(F.col("treated.position") - F.col("control.position")) <= 1, F.lit(False))
    met = met.select("treated", "control", near.alias("near")).checkpoint(eager=True)
    return met.where("near").drop("near"), met.where("not near").select(F.inline(F.array_compact(F.array("treated", "control"))))


def with_partner(rows: DataFrame) -> DataFrame:
    """The rows (person, treated, position...) for which a row of the other side and of another person is
    within 1 of their position.

    Only the outermost two people of each bucket and side matter to its neighbours. Few buckets are
    filled, however many rows there are: with a caliper of a fifth of the deviation, at most one row
    in (k/5)^2 is more than k buckets from the mean.
    """
    bucket = F.floor("position").alias("bucket")
    people = rows.groupBy(bucket, "treated", "person").agg(F.min("position").alias("low"), F.max("position").alias("high"))
    low, high = F.struct(F.col("low").alias("at"), "person"), F.struct(F.col("high").alias("at"), "person")
    first = people.groupBy("bucket", "treated").agg(F.min(low).alias("low1"), F.max(high).alias("high1"))
    ends = people.join(F.broadcast(first), ["bucket", "treated"]).groupBy("bucket", "treated").agg(
        F.first("low1").alias("low1"), F.min(F.when(F.col("person") != F.col("low1.person"), low)).alias("low2"),
        F.first("high1").alias("high1"), F.max(F.when(F.col("person") != F.col("high1.person"), high)).alias("high2"))
    seen = ends.select((~F.col("treated")).alias("treated"), "low1", "low2", "high1", "high2", "bucket",
                       F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
    from_bucket = lambda step, c: F.max(F.when(F.col("step") == step, F.col(c))).alias(f"{c}_{step + 1}")
    seen = seen.groupBy((F.col("bucket") + F.col("step")).alias("bucket"), F.col("treated")).agg(
        *[from_bucket(step, c) for step, c in ((-1, "low1"), (-1, "low2"), (0, "low1"), (0, "low2"), (1, "high1"), (1, "high2"))])
    nearest = lambda a, b: F.when(F.col(f"{a}.person") != F.col("person"), F.col(f"{a}.at")).otherwise(F.col(f"{b}.at"))
    fits = (nearest("low1_1", "low2_1").isNotNull() | (nearest("low1_0", "low2_0") - F.col("position") <= 1)
            | (F.col("position") - nearest("high1_2", "high2_2") <= 1))
    return rows.withColumn("bucket", bucket).join(F.broadcast(seen), ["bucket", "treated"]).where(fits).select(*rows.columns)


def matched_pairs(rows: DataFrame, caliper: float) -> DataFrame:
    """Pairs of ``rows`` (key, person, treated, score and any others) as structs ``treated`` and ``control``.

    Scores in a pair differ by at most ``caliper``, no person is in two pairs or in one twice, and no
    further pair could be added. Rows without a person, side or score stay alone. ``key`` must be unique.

    A person takes part with one row at a time. The search goes on with other rows of those still
    free until nobody has a possible partner, which is checked over all rows. Three in four people
    prefer a row of the rarer side, since that is what the others lack, and every other turn all
    prefer the same buckets, so that two with many rows each don't keep missing one another.
    """
    work_dir(rows.sparkSession)
    position = F.col("score") / F.lit(caliper) if caliper else F.lit(0.0)
    free = rows.where("key is not null and person is not null and treated is not null and score is not null").withColumn("position", position)
    bucket, found, turn = F.floor("position"), [], 0
    while True:
        free = with_partner(free).checkpoint(eager=True)
        sides = free.agg(F.count_if("treated"), F.count_if(~F.col("treated"))).first()
        if found and not any(sides):
            break
        chance = F.xxhash64("key", F.lit(turn))
        rare = (F.col("treated") == F.lit(sides[0] < sides[1])) & (F.pmod(F.xxhash64("person", F.lit(turn)), F.lit(4)) > 0)
        preferred = F.struct(rare, F.xxhash64(bucket, F.lit(turn)) if turn % 2 else F.lit(0), chance)
        waiting = free.groupBy("person").agg(F.max_by(F.struct(*free.columns), preferred).alias("row")).select("row.*")
        even, odd = F.floor(bucket / 2), F.floor((bucket + 1) / 2)
        steps = [(bucket, chance), (even, F.abs(F.col("position") - 2 * even - 1)), (odd, F.abs(F.col("position") - 2 * odd))]
        taken = []
        for place, order in steps if turn else [(F.floor(F.col("position") * FINE), chance), *steps]:
            pairs, waiting = _pair_up(waiting, place, order)
            taken.append(pairs)
        found += taken
        people = reduce(DataFrame.union, taken).select(F.explode(F.array("treated.person", "control.person")).alias("person"))
        free, turn = free.join(people, "person", "left_anti").select(*free.columns), turn + 1
    return reduce(DataFrame.union, found)
