"""Comparing all members of hash buckets with each other, whatever the buckets' sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members that one task compares with one another, or with as many others.
BLOCK = 4096


def in_blocks(rows: DataFrame, bucket: str, member: str, block: int = BLOCK, weight: str = "1") -> DataFrame:
    """``rows`` dealt to ``(bucket, left, right)``, so that every two members of a bucket meet in one such group.

    A bucket is cut into blocks of about ``block`` members, or of that sum of the
    SQL expression ``weight`` over them.  Each pair of
    blocks, and each block with itself, is a group of its own; ``own`` is the
    row's block.  Members of different blocks must be compared where ``left`` and
    ``right`` differ, members of one block where they are equal.  Buckets with
    one member are left out.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.expr(weight)).alias("_weight")).filter("_n > 1")
    dealt = rows.join(sizes, bucket).withColumn("_blocks", F.ceil(F.col("_weight") / block).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"left": F.least("own", "_other"), "right": F.greatest("own", "_other")}).drop(
        "_n", "_weight", "_blocks", "_other"
    )
