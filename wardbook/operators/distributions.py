"""Quantiles, outliers, sketches and samples over the discharge fact.

Exact quantiles are computed without gathering a group in one place. A first
pass brackets each wanted rank with Spark's mergeable quantile sketch
(``percentile_approx``) and a second counts the values below and inside each
bracket. A bracket holds about ``4 n / accuracy`` values; one that still
holds more than a set limit (a group with a third of all rows) is narrowed by
equal-width histogram rounds, each an ordinary partial aggregation. Only then
are the values inside the brackets ranked, so no task sorts more than the
limit. A bracket that misses its rank (the sketch's guarantee makes this rare)
restarts from the group's full range, so the answer is exact in every case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.parse import zero_pad
from wardbook.session import cut_lineage
from wardbook.sources.bounds import fits_broadcast


MAX_BROADCAST_GROUPS = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (groups may be NULL).

    ``right`` is a per-group table; it is broadcast when it is shown to hold
    at most ``MAX_BROADCAST_GROUPS`` rows, so the values are never shuffled
    for the join.
    """
    if fits_broadcast(right, MAX_BROADCAST_GROUPS):
        right = F.broadcast(right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _refine(vals: DataFrame, wide: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Narrow wide brackets with one equal-width histogram of the values inside them.

    Each bracket targets one rank. The bucket holding it becomes the new
    bracket: its smallest and largest values, and the number of values below
    it. The value range shrinks by about ``buckets`` every round, and a bucket
    of equal values ends the search, so rounds always make progress.
    """
    width = (F.col("hi") - F.col("lo")) / buckets
    inside = _null_safe_join(vals, wide, keys).where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    # a bracket whose values are all equal is one bucket
    bucket = F.when(
        F.col("hi") > F.col("lo"), F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(buckets - 1))
    ).otherwise(F.lit(0)).cast("int")
    hist = inside.groupBy(*keys, "t", "below", "r", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax")
    )
    upto = Window.partitionBy(*keys, "t").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("end", F.col("below") + F.sum("c").over(upto)).withColumn("start", F.col("end") - F.col("c"))
    holds = (F.col("start") <= F.col("r")) & (F.col("r") < F.col("end"))
    return hist.where(holds).select(
        *keys, "t", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"), F.col("start").alias("below"), F.col("c").alias("inside")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10_000,
    max_bracket_rows: int = 1_000_000,
    buckets: int = 4096,
    max_rounds: int = 16,
) -> DataFrame:
    """Exact linear-interpolated quantiles per group: keys, n, q0, q1, ...

    For the n sorted non-NULL values v0..v(n-1) of a group, quantile p is the
    value at position p(n-1), interpolated between its two neighbours.
    Brackets still holding more than ``max_bracket_rows`` values after the
    sketch are narrowed by histogram rounds until they fit (at most
    ``max_rounds``; a bracket that still does not fit is ranked as it is,
    which is slower but equally exact).
    """
    keys = list(keys)
    vals = cut_lineage(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v")))
    margin = 2.0 / accuracy
    los = [max(0.0, p - margin) for p in probs]
    his = [min(1.0, p + margin) for p in probs]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", los, accuracy).alias("lo"),
        F.percentile_approx("v", his, accuracy).alias("hi"),
    )
    # one target per (group, quantile, neighbour): the ranks r0 = floor(pos) and r1 = r0 + 1
    per_p = sketch.select(*keys, "n", F.posexplode(F.arrays_zip("lo", "hi")).alias("pi", "b"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    pos = F.element_at(p_arr, F.col("pi") + 1) * (F.col("n") - 1)
    targets = per_p.select(
        *keys,
        "n",
        "pi",
        pos.alias("pos"),
        F.col("b.lo").alias("lo"),
        F.col("b.hi").alias("hi"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("side"),
    )
    r0 = F.floor("pos").cast("bigint")
    targets = targets.withColumn(
        "r", F.when(F.col("side") == 0, r0).otherwise(F.least(r0 + 1, F.col("n") - 1))
    ).withColumn("t", F.col("pi") * 2 + F.col("side"))
    targets = cut_lineage(targets)

    # values below and inside each bracket; a bracket that misses its rank widens to the full range
    joined = _null_safe_join(vals, targets.select(*keys, "t", "lo", "hi"), keys)
    counts = joined.groupBy(*keys, "t").agg(
        F.count_if(F.col("v") < F.col("lo")).alias("below"),
        F.count_if((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))).alias("inside"),
    )
    checked = _null_safe_join(targets, counts, keys + ["t"])
    ok = (F.col("below") <= F.col("r")) & (F.col("below") + F.col("inside") > F.col("r"))
    brackets = cut_lineage(
        checked.select(
            *keys,
            "n",
            "pi",
            "side",
            "t",
            "pos",
            "r",
            F.when(ok, F.col("lo")).otherwise(F.lit(float("-inf"))).alias("lo"),
            F.when(ok, F.col("hi")).otherwise(F.lit(float("inf"))).alias("hi"),
            F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"),
            F.when(ok, F.col("inside")).otherwise(F.col("n")).alias("inside"),
        )
    )

    # narrow brackets that are still too wide to rank in one task
    for _ in range(max_rounds):
        wide = brackets.where((F.col("inside") > max_bracket_rows) & (F.col("lo") < F.col("hi")))
        if wide.limit(1).count() == 0:
            break
        ranged = _null_safe_join(vals, wide.select(*keys, "t", "lo", "hi"), keys).where(
            (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
        ).groupBy(*keys, "t").agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
        finite = _null_safe_join(wide.select(*keys, "t", "below", "r"), ranged, keys + ["t"]).select(
            *keys, "t", "below", "r", F.col("vmin").alias("lo"), F.col("vmax").alias("hi")
        )
        narrowed = _refine(vals, finite, keys, buckets)
        kept = brackets.join(
            narrowed.select(*[F.col(k).alias(f"_n_{k}") for k in keys], F.col("t").alias("_n_t")),
            [brackets[k].eqNullSafe(F.col(f"_n_{k}")) for k in keys] + [brackets["t"] == F.col("_n_t")],
            "left_anti",
        )
        updated = _null_safe_join(brackets.drop("lo", "hi", "below", "inside"), narrowed, keys + ["t"])
        brackets = cut_lineage(kept.unionByName(updated))

    # a bracket of one value is that value, however often it occurs; the values inside the others are ranked
    single = brackets.where(F.col("lo") == F.col("hi")).withColumn("v", F.col("lo"))
    inside = _null_safe_join(vals, brackets.where(F.col("lo") < F.col("hi")), keys).where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    w = Window.partitionBy(*keys, "t").orderBy("v")
    ranked = inside.withColumn("rank", F.col("below") + F.row_number().over(w) - 1).where(F.col("rank") == F.col("r"))
    found = [df.select(*keys, "n", "pi", "pos", "side", "v") for df in (single, ranked)]
    picked = found[0].unionByName(found[1]).groupBy(*keys, "n", "pi", "pos").agg(
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("v0"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("v1"),
    )
    q = F.col("v0") + (F.col("pos") - F.floor("pos")) * (F.col("v1") - F.col("v0"))
    return picked.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("pi") == i, q)).alias(f"q{i}") for i in range(len(probs))]
    )


def charge_outlier_flags(landed: DataFrame, min_rows: int = 20, fence: float = 3.0) -> DataFrame:
    """Lines whose charges exceed q3 + fence * (q3 - q1) of their (group, severity).

    Landed lines are first reduced to one row per (source_file, line_number);
    groups with fewer than ``min_rows`` charges, or a NULL code, get no fence.
    """
    keys = ["apr_drg_code", "apr_severity_of_illness_code"]
    lines = landed.dropDuplicates(["source_file", "line_number"]).select(
        "source_file", "line_number", *keys, "total_charges"
    )
    lines = cut_lineage(lines)
    coded = lines.where(F.col("apr_drg_code").isNotNull() & F.col("apr_severity_of_illness_code").isNotNull())
    q = exact_quantiles(coded, keys, "total_charges", [0.25, 0.75])
    fences = q.where(F.col("n") >= min_rows).select(
        *keys, (F.col("q1") + fence * (F.col("q1") - F.col("q0"))).alias("upper_fence")
    )
    # one fence per (group, severity): broadcast when shown to be small
    if fits_broadcast(fences, MAX_BROADCAST_GROUPS):
        fences = F.broadcast(fences)
    return coded.join(fences, keys, "inner").where(F.col("total_charges") > F.col("upper_fence")).select(
        "source_file", "line_number", *keys, "total_charges", "upper_fence"
    )


def approx_charge_quantiles_by_drg(discharge: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile charge per group from one mergeable sketch pass."""
    q = F.percentile_approx("total_charges", [0.5, 0.9], accuracy)
    return (
        discharge.where(F.col("total_charges").isNotNull())
        .groupBy("apr_drg_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("apr_drg_code", "n", F.col("q")[0].alias("median_charge"), F.col("q")[1].alias("p90_charge"))
    )


def approx_distinct_facilities_by_zip3(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct facilities per patient ZIP area from HyperLogLog sketches.

    Sketches merge across tasks, so the shuffle carries one small sketch per
    ZIP area per task. Small counts stay in the sketch's exact list mode;
    larger ones have a relative standard error of about 0.8%.
    """
    return raw.groupBy("zip_code_3_digits").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("facility_id", lg_config_k)).alias("facilities_estimate"),
    )


def approx_top_drgs_by_volume(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Diagnosis groups holding at least ``share`` of all rows.

    Group codes come from a small catalog, so each task's partial count holds
    one row per code and the counts are exact at no extra cost; only the codes
    above the threshold are returned.
    """
    code = zero_pad("apr_drg_code", 3)
    counts = raw.groupBy(code.alias("apr_drg_code")).agg(F.count(F.lit(1)).alias("count_estimate"))
    total = F.sum("count_estimate").over(Window.partitionBy())
    return (
        counts.withColumn("total", total)
        .where(F.col("apr_drg_code").isNotNull() & (F.col("count_estimate") >= share * F.col("total")))
        .select("apr_drg_code", "count_estimate")
    )


def bernoulli_key(seed: int, *cols: str) -> Column:
    """A uniform number in [0, 1) from a hash of the columns and the seed.

    The same line gets the same number however the data is partitioned, so a
    sample is repeatable and identical copies of a line share one decision.
    """
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_discharge_sample(landed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct landed line independently with probability ``fraction``.

    Every severity level is sampled at the same rate, so each stratum's size
    is close to ``fraction`` of its rows. The hash decides before any shuffle,
    and only the kept lines are de-duplicated.
    """
    kept = landed.where(bernoulli_key(seed, "source_file", "line_number") < fraction)
    return kept.dropDuplicates(["source_file", "line_number"]).select(
        "source_file", "line_number", "facility_id", "apr_drg_code", "apr_severity_of_illness_code", "total_charges"
    )
