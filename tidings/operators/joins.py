"""Join occurrence rows to a vocabulary-sized lookup table.

The join is lazy: Spark picks broadcast or shuffle from the sizes it measures,
and nothing is cached, so a later run over grown tables sees every word. As a left
join it can only ever broadcast the lookup table: Spark takes occurrence rows for
small when the text they come from is well compressed. The one key known to be hot,
the empty token between adjacent white space, is spread over several tasks; other
skew is left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY = ""
SALT_BUCKETS = 16


def lookup_join(big: DataFrame, small: DataFrame, key: str, salt_of: list[str], buckets: int = SALT_BUCKETS) -> DataFrame:
    """Every row of ``big`` with the columns of ``small`` for its ``key``, null if there are
    none; rows of the hot key are dealt out by a hash of ``salt_of``."""
    hot = F.col(key) == HOT_KEY
    salt = F.when(hot, F.pmod(F.xxhash64(*salt_of), F.lit(buckets)).cast("int")).otherwise(0)
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    joined = big.withColumn("_salt", salt).join(small.withColumn("_salt", F.explode(salts)), [key, "_salt"], "left")
    return joined.drop("_salt")
