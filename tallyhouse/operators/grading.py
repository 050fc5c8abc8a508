"""Marks to grades by fixed bands (no range check on the marks)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grade bands, highest first: lowest mark of the band, grade, comment.
GRADE_BANDS = [
    (90, "A+", "Excellent"),
    (75, "A", "Very Good"),
    (60, "B", "Good"),
    (40, "C", "Needs Improvement"),
]
FAIL_GRADE = ("F", "Failed")


def _banded(marks: Column, pick: int, fallback: str) -> Column:
    expr = None
    for low, grade, comment in GRADE_BANDS:
        value = F.lit((grade, comment)[pick])
        expr = F.when(marks >= low, value) if expr is None else expr.when(marks >= low, value)
    return expr.otherwise(F.lit(fallback))


def grade(marks: DataFrame, column: str = "marks") -> tuple[DataFrame, DataFrame]:
    """(graded rows with grade and comment, rows without a mark)."""
    m = F.col(column)
    graded = marks.filter(m.isNotNull()).withColumns(
        {"grade": _banded(m, 0, FAIL_GRADE[0]), "comment": _banded(m, 1, FAIL_GRADE[1])}
    )
    rejects = marks.filter(m.isNull()).withColumn("reject_reason", F.lit("marks_required"))
    return graded, rejects
