"""A bounded sample of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, limit: int,
                   metadata: tuple[str, ...] = ()) -> DataFrame:
    """Columns text, label and m0, m1, ... for ``metadata``, of the rows of ``docs``
    whose id is among ``limit`` ids labelled 0 or 1, the first by a hash of the id.
    The chosen labels are few and go to every task, so texts are not shuffled.
    NULL texts are left out."""
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       *(F.col(m).cast("double").alias(f"m{k}") for k, m in enumerate(metadata)))
    return rows.where("text is not null").join(F.broadcast(chosen), "id").drop("id")
