"""Which documents are held out of learning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def is_held_out(doc_id: str) -> Column:
    """True for the fold of documents that no model learns from; a NULL id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
