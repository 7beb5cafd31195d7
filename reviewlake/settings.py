"""Size thresholds that select an execution strategy. They do not affect results beyond floating-point rounding.

Each can be overridden like any Spark setting, for example ``--conf spark.reviewlake.broadcastBytes=268435456``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join. Larger tables use a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.reviewlake.broadcastBytes", 64 * 1024 * 1024)

# Broadcast threshold for the lemma dictionary and word vectors. Higher because the fallback shuffles every word.
LEXICON_BYTES = ConfigLimit("spark.reviewlake.lexiconBytes", 256 * 1024 * 1024)

# Keys with more rows than this are treated as skewed and split across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.reviewlake.hotKeyRows", 2_000_000)

# Maximum customers per task when computing top-N lists, and minimum products per pass over a large catalogue.
BLOCK_ROWS = ConfigLimit("spark.reviewlake.blockRows", 100_000)

# Lake files below this size are compacted when their partition is rewritten.
SMALL_FILE_BYTES = ConfigLimit("spark.reviewlake.smallFileBytes", 4 * 1024 * 1024)
