"""How far the charges of a delivery differ from those of the deliveries before it.

Each delivery is summed up once, by its number of charges and ``POINTS`` quantiles. The
share of charges up to any amount follows from these to within 1 / POINTS, and so does that
of several deliveries together, as each counts by its size. So the past of a delivery is
put together from summaries, however long it is, and its lines are not read again.

Deliveries in a row are also summed up together, in blocks of two, four, eight and so on.
A past is then made of few blocks, and the work grows with the number of deliveries, not
with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.curate import discharge_columns

#: Quantiles kept of each delivery, and how exact Spark's sketch finds them.
POINTS = 250
ACCURACY = 10_000
_DAY = 86_400_000_000

SUMMARY = "source_file string, landed_at timestamp, charges bigint, points array<double>"


def delivery_summaries(raw: DataFrame) -> DataFrame:
    """``source_file, landed_at, charges, points`` of raw landed lines, repeats of a line counted once.

    A delivery lands with its first line. Without charges, ``points`` is NULL.
    """
    charges = raw.select("source_file", "line_number", "received_at", *discharge_columns())
    lines = charges.groupBy("source_file", "line_number").agg(
        F.min("received_at").alias("received_at"), F.min("total_charges").alias("total_charges")
    )
    shares = [n / POINTS for n in range(1, POINTS + 1)]
    return lines.groupBy("source_file").agg(
        F.min("received_at").alias("landed_at"),
        F.count("total_charges").alias("charges"),
        F.percentile_approx("total_charges", shares, ACCURACY).alias("points"),
    )


def _past_blocks(judged: DataFrame, held: DataFrame, span: int) -> DataFrame:
    """``source_file, slot, level, block``: the blocks that make up the past of each judged delivery.

    A past reaches from somewhere in one slot of ``span`` microseconds to somewhere in the next.
    """
    edges = F.explode(F.array(*[F.struct((F.unix_micros("landed_at") - back).alias("at"), F.lit(back > 0).alias("opens")) for back in (span, 0)]))
    marks = held.select(F.lit(None).cast("string").alias("source_file"), "at", F.lit(None).cast("boolean").alias("opens"), F.lit(1).alias("held"))
    marks = marks.unionByName(judged.select("source_file", edges.alias("edge")).select("source_file", "edge.*", F.lit(0).alias("held")))
    in_slot = Window.partitionBy("slot")
    earlier = in_slot.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = marks.withColumn("slot", F.floor(F.col("at") / span)).select(
        "source_file", "slot", "opens", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(in_slot).alias("size")
    )
    places = counted.where("opens is not null").selectExpr(
        "source_file", "slot", "if(opens, before, 0) as start", "if(opens, size, before) as stop"
    )
    # a block of each size at most stands at either end of the places, as in binary numbers
    ends = places.where("start < stop").selectExpr("*", "explode(sequence(0, length(bin(stop)) - 1)) as level").selectExpr(
        "source_file", "slot", "level", "shiftright(start + shiftleft(1L, level) - 1, level) as head", "shiftright(stop, level) as tail"
    )
    found = "explode(array_compact(array(if(head % 2 = 1, head, null), if(tail % 2 = 1, tail - 1, null)))) as block"
    return ends.where("head < tail").selectExpr("source_file", "slot", "level", found)


def _block_points(held: DataFrame) -> DataFrame:
    """``slot, level, block, amount, weight``: ``POINTS`` quantiles of the charges of each block.

    A block of ``level`` n has two to the power of n deliveries that landed one after another.
    The weights of its amounts add up to ``POINTS`` times its charges.
    """
    in_slot = Window.partitionBy("slot")
    place = F.row_number().over(in_slot.orderBy("at", "source_file")) - 1
    placed = held.withColumn("place", place).withColumn("size", F.count(F.lit(1)).over(in_slot))
    leaves = placed.selectExpr("slot", "place", "charges", "points", "explode(sequence(0, length(bin(size)) - 1)) as level")
    key = ["slot", "level", "block"]
    amounts = leaves.selectExpr("slot", "level", "shiftright(place, level) as block", "charges", "explode(points) as amount")
    steps = amounts.groupBy(*key, "amount").agg(F.sum("charges").alias("weight"))
    whole = Window.partitionBy(*key)
    so_far = whole.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = steps.withColumn("sum", F.sum("weight").over(so_far)).withColumn("charges", F.expr(f"sum(weight) over (partition by {', '.join(key)}) div {POINTS}"))
    # an amount stands for each quantile that is reached with it
    return summed.selectExpr(*key, "amount", "(sum div charges - (sum - weight) div charges) * charges as weight").where("weight > 0")


def delivery_drift(judged: DataFrame, known: DataFrame, days: int = 90) -> DataFrame:
    """``source_file, charges, past_charges, drift, passed`` of the ``judged`` summaries.

    The past of a delivery is made of those ``known`` summaries that landed before it, at
    most ``days`` times 24 hours earlier. ``drift`` is the greatest difference between the
    share of its charges and of past charges up to any amount, to within 0.01. It fails when
    that is more than chance explains in numbers of this size. Without charges on either
    side both are NULL.

    A past holds ``POINTS`` numbers for each of its blocks of deliveries.
    """
    span = days * _DAY
    at = F.unix_micros("landed_at")
    held = known.where("charges > 0").select("source_file", at.alias("at"), F.floor(at / span).alias("slot"), "charges", "points")
    past = _past_blocks(judged, held, span).join(_block_points(held), ["slot", "level", "block"])
    none = F.lit(0).cast("bigint")
    steps = (
        past.select("source_file", "amount", none.alias("own"), F.col("weight").alias("past"))
        .unionByName(judged.select("source_file", F.explode("points").alias("amount"), F.lit(1).cast("bigint").alias("own"), none.alias("past")))
        .groupBy("source_file", "amount")
        .agg(F.sum("own").alias("own"), F.sum("past").alias("past"))
    )
    whole = Window.partitionBy("source_file")
    so_far = whole.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_past = F.when(F.sum("past").over(whole) > 0, F.sum("past").over(so_far) / F.sum("past").over(whole))
    gaps = steps.select("source_file", "past", F.abs(F.sum("own").over(so_far) / POINTS - of_past).alias("gap"))
    found = gaps.groupBy(F.col("source_file").alias("_file")).agg(
        F.max("gap").alias("gap"), F.expr(f"sum(past) div {POINTS}").alias("_past")
    )
    report = judged.join(found, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file",
        "charges",
        F.coalesce("_past", none).alias("past_charges"),
        F.when(F.col("charges") > 0, F.col("gap")).alias("drift"),
    )
    # without charges on a side there is no drift, and nothing to divide by
    chance = F.sqrt(1 / F.greatest("charges", F.lit(1)) + 1 / F.greatest("past_charges", F.lit(1)))
    return report.withColumn("passed", F.col("drift") <= 0.05 + 2 * chance)
