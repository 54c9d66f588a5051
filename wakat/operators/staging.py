"""Raw documents to staging rows: flatten the ``results`` array and extract the
fifteen typed staging fields of each posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakat.functions import json as J
from wakat.schemas import STAGING_COLUMNS

# JSON path of each staging column inside a posting object, with its type.
# location.area is [country, province, city], counted from 0.
POSTING_FIELDS = [
    ("job_id", "$.id", "string"),
    ("job_title", "$.title", "string"),
    ("job_description", "$.description", "string"),
    ("company_name", "$.company.display_name", "string"),
    ("voivodeship", "$.location.area[1]", "string"),
    ("city", "$.location.area[2]", "string"),
    ("location_full", "$.location.display_name", "string"),
    ("salary_min", "$.salary_min", "double"),
    ("salary_max", "$.salary_max", "double"),
    ("job_url", "$.redirect_url", "string"),
    ("contract_type", "$.contract_type", "string"),
    ("category_label", "$.category.label", "string"),
    ("category_tag", "$.category.tag", "string"),
]


def parsed_documents(raw: DataFrame, content: str = "raw_content") -> DataFrame:
    """Raw rows with the document parsed into a VARIANT column ``doc``.

    Accepts ``raw_content`` as JSON text or as an already parsed VARIANT."""
    dtype = dict(raw.dtypes)[content]
    doc = F.col(content) if dtype == "variant" else J.parse_document(content)
    return raw.withColumn("doc", doc)


def flatten_results(raw: DataFrame, keep: tuple[str, ...] = ("file_name", "ingested_at"),
                    content: str = "raw_content") -> DataFrame:
    """One row per element of each document's top-level ``results`` array, with
    the element as VARIANT ``posting`` and its 0-based position ``pos``.

    A missing, null or empty array yields no rows; repeated raw rows give
    repeated output rows.  Explosion runs inside the scan's stage, no shuffle.
    """
    docs = parsed_documents(raw, content)
    return docs.select(*keep, F.posexplode(J.results_array("doc")).alias("pos", "posting")) \
        .withColumn("pos", F.col("pos").cast("int"))


def extract_postings(flat: DataFrame, loaded_at: str = "ingested_at") -> DataFrame:
    """The fifteen staging columns from flattened postings.

    Text is not trimmed or recased; a missing path gives NULL; a quoted number
    becomes a double; ``created`` drops any zone suffix and keeps the
    wall-clock time; ``loaded_at`` is the raw row's load time.
    """
    cols = [J.field("posting", path, type_).alias(name) for name, path, type_ in POSTING_FIELDS]
    cols.append(J.to_timestamp_ntz(J.field("posting", "$.created", "string")).alias("created_at"))
    cols.append(F.col(loaded_at).cast("timestamp_ntz").alias("loaded_at"))
    return flat.select(*cols).select(*STAGING_COLUMNS)


def high_water_mark(target: DataFrame, col: str = "loaded_at"):
    """The target's newest value of ``col`` (None for an empty target).

    Evaluated once on the driver as a single value, so the filter that uses it
    is a literal comparison that Parquet scans can push down."""
    return target.agg(F.max(col)).first()[0]


def newer_than(source: DataFrame, mark, col: str = "loaded_at") -> DataFrame:
    """Rows strictly newer than ``mark``; all rows when ``mark`` is None.

    Rows at the mark or earlier are dropped even when the target lacks them,
    and rows with a NULL ``col`` are dropped unless the mark is None."""
    if mark is None:
        return source
    return source.where(F.col(col) > F.lit(mark))


def stage_postings(raw: DataFrame, staging: DataFrame | None = None) -> DataFrame:
    """Staging rows of the raw documents loaded after staging's newest load
    (all documents when staging is empty or absent); repeats are kept."""
    mark = high_water_mark(staging) if staging is not None else None
    fresh = newer_than(raw, mark, "ingested_at")
    return extract_postings(flatten_results(fresh))
