"""Folders of CSV extracts, bounded partitions and repaired tables, on made-up lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from raw_rows import raw_discharges
from wardbook import schemas
from wardbook.operators.curate import build_landed_discharge
from wardbook.plans import layout, repair

# made-up extracts: other column orders, quoted commas, quotes and line breaks, outer spaces, empty cells
FIRST = 'Facility Id,Total Charges,Race,APR Severity of Illness Code\n1,10.5,"White, ""x""\nand more",1\n2,,"",2\n'
SECOND = "Race,APR Severity of Illness Code,Facility Id\n Other ,1,3\n,,4\n"


def test_no_partition_exceeds_the_limit(spark, scratch):
    severities = [1] * 1000 + [2] * 30 + [3] + [None] * 61
    table = spark.createDataFrame([(str(i % 7), s) for i, s in enumerate(severities)], f"facility_id string, {layout.SEVERITY} int")
    full = table.select([F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DISCHARGE])
    layout.write_bounded(full.repartition(5), f"{scratch}/parts", 30)
    sizes = layout.partition_sizes(spark, f"{scratch}/parts").collect()
    per_code = Counter()
    for r in sizes:
        assert 0 < r["row_count"] <= 30
        per_code[r[layout.SEVERITY]] += r["row_count"]
    assert per_code == Counter(severities)
    assert Counter(r[layout.SEVERITY] for r in sizes) == {1: 34, 2: 1, 3: 1, None: 3}
    assert len({r["partition_name"] for r in sizes}) == len(sizes)
    back = layout.read_bounded(spark, f"{scratch}/parts")
    assert back.schema == schemas.DISCHARGE
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, full.collect()))


def test_damaged_lines_are_found_and_mended(spark, scratch):
    lines = [dict(apr_severity_of_illness_code=s, total_charges=c) for s, c in [("1", "1"), ("1", "2"), ("2", "3"), (None, "4"), ("3", None), ("4", "5")]]
    landed = raw_discharges(spark, lines)
    right = build_landed_discharge(landed)
    table = f"{scratch}/discharge"
    line = F.col("line_number")
    # line 2 is lost, 3 stored twice, 4 under another severity, 5 without charges; line 99 never landed
    faulty = right.where(line != 2).union(right.where(line == 3)).union(right.where(line == 7).withColumn("line_number", F.lit(99)).withColumn(repair.SEVERITY, F.lit(8)))
    faulty = faulty.withColumn(repair.SEVERITY, F.when(line == 4, 9).otherwise(F.col(repair.SEVERITY)))
    faulty = faulty.withColumn("total_charges", F.when(line != 5, F.col("total_charges")))
    faulty.write.partitionBy(repair.SEVERITY).parquet(table)
    untouched = {file for file in spark.read.parquet(table).inputFiles() if f"{repair.SEVERITY}=3/" in file}
    found = repair.repair(landed.union(landed), table).collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 2, 1, 15.0, 17.0)]
    assert Counter(map(tuple, repair.read_lines(spark, table).collect())) == Counter(map(tuple, right.collect()))
    assert untouched and untouched <= set(spark.read.parquet(table).inputFiles())
    assert repair.repair(landed, table).count() == 0
