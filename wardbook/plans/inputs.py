"""The landed inputs of one warehouse and their curated forms.

A folder of landed tables holds ``discharge_records``, ``facility_info``,
``drg_documents`` and ``infection_reports`` as Parquet. ``Inputs`` reads them
with declared schemas and derives the curated tables lazily, so a job only
scans what its plan needs and Catalyst prunes columns down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schemas
from wardbook.operators import curate
from wardbook.sources.files import read_csv_text, read_landed

DISCHARGES = "discharge_records"
FACILITIES = "facility_info"
DRG_DOCUMENTS = "drg_documents"
INFECTIONS = "infection_reports"
PATIENT_LINKS = "patient_links"


class _Curated:
    """Curated tables derived lazily from the raw inputs of a subclass."""

    def raw_discharges(self) -> DataFrame:
        raise NotImplementedError

    def raw_facilities(self) -> DataFrame:
        raise NotImplementedError

    def drg_documents(self) -> DataFrame:
        raise NotImplementedError

    def raw_infections(self) -> DataFrame:
        raise NotImplementedError

    def discharge(self) -> DataFrame:
        return curate.build_discharge(self.raw_discharges())

    def landed_discharge(self) -> DataFrame:
        return curate.build_landed_discharge(self.raw_discharges())

    def medical_facility(self) -> DataFrame:
        return curate.build_medical_facility(self.raw_facilities())

    def drg_code(self) -> DataFrame:
        return curate.build_drg_code(self.drg_documents())

    def mdc_code(self) -> DataFrame:
        return curate.build_mdc_code(self.raw_discharges())

    def infection(self) -> DataFrame:
        return curate.build_infection(self.raw_infections())


@dataclass(frozen=True)
class Inputs(_Curated):
    """Landed tables stored as Parquet in one folder."""

    spark: SparkSession
    source_dir: str

    def raw_discharges(self) -> DataFrame:
        return read_landed(self.spark, self.source_dir, DISCHARGES, schemas.RAW_DISCHARGE)

    def raw_facilities(self) -> DataFrame:
        return read_landed(self.spark, self.source_dir, FACILITIES, schemas.RAW_FACILITY)

    def drg_documents(self) -> DataFrame:
        return read_landed(self.spark, self.source_dir, DRG_DOCUMENTS, schemas.RAW_DRG_DOCUMENT)

    def raw_infections(self) -> DataFrame:
        return read_landed(self.spark, self.source_dir, INFECTIONS, schemas.RAW_INFECTION)

    def patient_links(self) -> DataFrame:
        return read_landed(self.spark, self.source_dir, PATIENT_LINKS, schemas.PATIENT_LINKS)


def _number_rows(df: DataFrame) -> DataFrame:
    """Number each file's rows from 2 as ``_row``.

    Rows are numbered within the blocks in which Spark reads a file, and each
    block starts after the rows of the ones before it, so no task holds a
    whole file.
    """
    block = ["_file_path", "_block_start"]
    within = F.row_number().over(Window.partitionBy(*block).orderBy("_read_order"))
    before = Window.partitionBy("_file_path").orderBy("_block_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*block).count()
    starts = sizes.select(*block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return df.withColumn("_in_block", within).join(starts, block).withColumn("_row", F.col("_before") + F.col("_in_block") + 1)


@dataclass(frozen=True)
class LandedFiles(_Curated):
    """Landed files as delivered: header CSV extracts and column-oriented JSON catalogs.

    CSV headers map to raw column names ('APR DRG Code' becomes
    'apr_drg_code'); absent columns are NULL. ``source_file`` and
    ``received_at`` come from each file's name and modification time, and
    ``line_number`` counts the file's rows from 2, after the header.
    """

    spark: SparkSession
    discharge_paths: tuple[str, ...]
    facility_paths: tuple[str, ...]
    drg_paths: tuple[str, ...]
    infection_paths: tuple[str, ...] = ()
    sep: str = ","
    multi_line: bool = False

    def _csv(self, paths: tuple[str, ...], schema: T.StructType) -> DataFrame:
        if not paths:
            # an input that was not delivered reads as empty
            return self.spark.createDataFrame([], schema)
        text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        df = read_csv_text(self.spark, list(paths), sep=self.sep, multi_line=self.multi_line, with_file=True)
        if "line_number" in schema.fieldNames():
            df = _number_rows(df)
        present = set(df.columns)
        cols = []
        for f in schema.fields:
            if f.name == "source_file":
                cols.append(F.col("_file_name").alias("source_file"))
            elif f.name == "received_at":
                cols.append(F.col("_file_modified").alias("received_at"))
            elif f.name == "line_number":
                cols.append(F.col("_row").cast(f.dataType).alias("line_number"))
            elif f.name in text and f.name in present:
                cols.append(F.col(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def raw_discharges(self) -> DataFrame:
        return self._csv(self.discharge_paths, schemas.RAW_DISCHARGE)

    def raw_facilities(self) -> DataFrame:
        return self._csv(self.facility_paths, schemas.RAW_FACILITY)

    def drg_documents(self) -> DataFrame:
        if not self.drg_paths:
            return self.spark.createDataFrame([], schemas.RAW_DRG_DOCUMENT)
        docs = self.spark.read.text(list(self.drg_paths), wholetext=True)
        return docs.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("body"),
        )

    def raw_infections(self) -> DataFrame:
        return self._csv(self.infection_paths, schemas.RAW_INFECTION)
