"""An incrementally maintained extract of mean ratings per product that applies corrections without a rebuild."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from reviewlake.operators.cleaning import is_complete
from reviewlake.operators.joins import fits_broadcast
from reviewlake.operators.metrics import filter_rated_reviews
from reviewlake.operators.versions import has_key_and_date
from reviewlake.schema import REQUIRED_FIELDS, REVIEW_FIELDS
from reviewlake.sources.journal import Journal
from reviewlake.sources.totals import open_running_totals
from reviewlake.workspace import checkpoint

PRODUCT_KEYS = ["product_category", "product_id"]


class ProductRatings:
    """Rating count and mean per product, over the latest review versions that have the ``required`` fields.

    State is stored as a count per product and star value, because counts can be retracted exactly and floating-point
    sums cannot. A ledger records the versions that each step made current, without their bodies, so that a later
    step can retract a corrected review's previous contribution. A step reads only the ledger buckets for its own
    keys and writes only the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        required: Sequence[str] = REQUIRED_FIELDS,
    ):
        self._spark = spark
        self._folder = folder
        key_schema = "product_category string, product_id string, stars double"
        self._counts = open_running_totals(
            spark, f"{folder}/counts", key_schema, "rated_count bigint"
        )
        self._version = _build_version_sort_key(required)
        self._swap = inline(
            array(
                _build_signed_delta("version", 1), _build_signed_delta("replaced", -1)
            )
        )

    def read(self) -> DataFrame:
        count = F.sum("rated_count")
        mean = F.sum(col("stars") * col("rated_count")) / count
        return (
            self._counts.read()
            .groupBy(PRODUCT_KEYS)
            .agg(count.alias("rated_count"), mean.alias("avg_stars"))
        )

    def apply(self, step: str, versions: DataFrame) -> None:
        """Apply a batch of review versions: first the lake, then each update batch. Idempotent per ``step``."""
        incoming_df = versions.filter(has_key_and_date()).select(
            "review_id", self._version.alias("version")
        )
        ledger = Journal(
            self._spark,
            f"{self._folder}/ledger",
            incoming_df.schema,
            _get_latest_versions,
            key="review_id",
        )
        if step in ledger.applied:
            return
        keys = incoming_df.select("review_id")
        join_keys = broadcast(keys) if fits_broadcast(keys) else keys.distinct()
        existing_df = ledger.near(keys).join(join_keys, "review_id", "semi")
        changes_df = checkpoint(
            incoming_df.unionByName(
                existing_df.withColumn("replaced", col("version")),
                allowMissingColumns=True,
            )
            .groupBy("review_id")
            .agg(F.max("version").alias("version"), F.max("replaced").alias("replaced"))
            .filter("version IS DISTINCT FROM replaced")
        )
        if not changes_df.isEmpty():
            # Write the ledger last, so that a retry after a failure between the two writes finds the same changes.
            deltas_df = changes_df.select(self._swap).filter("complete")
            self._counts.add(
                step,
                filter_rated_reviews(deltas_df).select(
                    *PRODUCT_KEYS, "stars", "rated_count"
                ),
            )
            ledger.add(step, changes_df.drop("replaced"))


def _get_latest_versions(entries: DataFrame) -> DataFrame:
    return entries.groupBy("review_id").agg(F.max("version").alias("version"))


def _build_version_sort_key(required: Sequence[str]) -> Column:
    """Build a struct that sorts like the full record wherever the choice of version affects the aggregates.

    Fields after the last relevant one are omitted, as they only break ties between versions that contribute equally.
    For the body, only whether it is null matters, and ``complete`` captures that.
    """
    last_index = max(map(REVIEW_FIELDS.index, [*required, "star_rating"]))
    sort_fields = [
        name
        for name in REVIEW_FIELDS[: last_index + 1]
        if name not in ("review_id", "review_body")
    ]
    return struct("updated_ts", *sort_fields, is_complete(required).alias("complete"))


def _build_signed_delta(version_col: str, sign: int) -> Column:
    fields = (
        f"{version_col}.{name}" for name in (*PRODUCT_KEYS, "star_rating", "complete")
    )
    return struct(*fields, lit(sign).alias("rated_count"))
