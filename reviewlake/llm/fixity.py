"""Fixity checks for replicated web archives using Merkle trees.

The leaves of a replica's tree are its record hashes. The levels above are 64 KiB ranges, 16 MiB ranges, files, hash
buckets of file names, and the root. Nodes are keyed by byte offset rather than record index, so one corrupt record
leaves all other branches aligned. No node has more than a few thousand children.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from reviewlake.llm import warc
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint, stage

NODE_KEY = ["file", "offset"]
_PARENT_KEY = ["parent_file", "parent_offset"]

# SQL expressions for the (file, offset) key of a node's parent, one pair per level from the leaves up.
_PARENT_KEY_EXPRS = (
    ("file", "shiftleft(shiftright(offset, 16), 16)"),
    ("file", "shiftleft(shiftright(offset, 24), 24)"),
    ("file", "0L"),
    ("''", "pmod(xxhash64(file), 4096)"),
    ("''", "0L"),
)
_NUM_LEVELS = len(_PARENT_KEY_EXPRS) + 1


@dataclass(frozen=True)
class MerkleTrees:
    """The Merkle trees of ``replicas``, stored as one DataFrame per level from the leaves to the roots."""

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, files: DataFrame, replicas: Sequence[str]) -> MerkleTrees:
        """Build the trees from ``files`` (``replica``, ``file``, ``path``), reading each once and shuffling only hashes.

        ``replicas`` lists the replicas to compare, most trusted first; a replica without files is treated as empty.
        Rows with nulls, rows of other replicas and extra columns are ignored. Duplicate file entries count once.
        """
        valid_files = (
            files.select("replica", "file", "path")
            .dropna()
            .filter(col("replica").isin(*replicas))
        )
        levels = [stage(warc.read_spans(valid_files, payloads=False).drop("payload"))]
        for level in range(len(_PARENT_KEY_EXPRS)):
            children = array_sort(collect_set(struct(*NODE_KEY, "digest")))
            digest = unhex(
                sha2(concat(lit(f"level {level + 1} "), to_json(children)), 256)
            )
            parents = (
                levels[-1].groupBy("replica", *_parent_key_columns(level)).agg(digest)
            )
            levels.append(checkpoint(parents.toDF("replica", *NODE_KEY, "digest")))
        return cls(tuple(dict.fromkeys(replicas)), tuple(levels))

    @classmethod
    def load(
        cls, spark: SparkSession, folders: Sequence[str], replicas: Sequence[str]
    ) -> MerkleTrees:
        """Load and combine the trees of ``replicas`` from ``folders``, which may come from other sites or runs."""
        levels = (
            spark.read.parquet(*(f"{folder}/level-{level}" for folder in folders))
            for level in range(_NUM_LEVELS)
        )
        replica_filter = col("replica").isin(*replicas)
        return cls(
            tuple(dict.fromkeys(replicas)),
            tuple(nodes.filter(replica_filter) for nodes in levels),
        )

    def save(self, folder: str) -> None:
        """Write the trees to a new folder, so that later audits do not have to reread these replicas."""
        for level, nodes in enumerate(self.levels):
            nodes.write.parquet(f"{folder}/level-{level}")

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash in hex, or ``None`` for an empty replica."""
        root_hashes = {
            row.replica: row.digest.hex() for row in self.levels[-1].collect()
        }
        return {replica: root_hashes.get(replica) for replica in self.replicas}

    def mismatches(self) -> list[DataFrame]:
        """Return the nodes that differ between replicas, as one DataFrame per level from the roots down.

        Only the children of mismatched nodes are compared. If the roots match, only the root level is returned.
        """
        diffs = [self._disagreeing(self.levels[-1])]
        if not diffs[0].isEmpty():
            for level in reversed(range(len(_PARENT_KEY_EXPRS))):
                children = self.levels[level].select(
                    "replica", *NODE_KEY, "digest", *_parent_key_columns(level)
                )
                diffs.append(
                    self._disagreeing(
                        lookup_join(
                            children, diffs[-1].toDF(*_PARENT_KEY), _PARENT_KEY, "semi"
                        )
                    )
                )
        return diffs

    def damage(self) -> DataFrame:
        """Return one row per replica and offset that differs from the consensus, or none for equal or empty replicas.

        The consensus is the version held by the most replicas. Unreadable bytes get no vote; ties prefer a record
        over a missing one, and then the more trusted replica. The columns are ``replica``, ``file``, ``offset``, the
        observed ``length``, the ``problem`` (``unreadable``, ``altered``, ``missing`` or ``extra``), the affected
        ``record_id`` and ``url``, and the replica to ``repair_from``, if any. Records shifted by an insertion are
        reported as missing at their old offsets and extra at their new ones.
        """
        mismatched_keys = self.mismatches()[-1]
        expected = mismatched_keys.withColumn(
            "replica", explode(lit(list(self.replicas)).cast("array<string>"))
        )
        leaves = lookup_join(
            self.levels[0], mismatched_keys, NODE_KEY, "semi"
        ).distinct()
        versions = expected.join(leaves, [*NODE_KEY, "replica"], "left")

        present = col("digest").isNotNull()
        readable = col("record_id").isNotNull()
        votes = count_if(readable | ~present).over(
            Window.partitionBy(*NODE_KEY, "digest")
        )
        priority = -array_position(
            lit(list(self.replicas)).cast("array<string>"), col("replica")
        )
        rank_key = struct(
            "votes", readable, priority, "replica", "digest", "record_id", "url"
        )
        resolved = versions.withColumn("votes", votes).withColumn(
            "right", F.max(rank_key).over(Window.partitionBy(*NODE_KEY))
        )

        repairable = col("right.record_id").isNotNull()
        problem = (
            when(present & ~readable, "unreadable")
            .when(~present & repairable, "missing")
            .when(readable & ~repairable, "extra")
            .when(col("digest") != col("right.digest"), "altered")
        )
        record_columns = [
            coalesce(f"right.{name}", name).alias(name) for name in ("record_id", "url")
        ]
        repair_from = when(repairable, col("right.replica")).alias("repair_from")
        findings = resolved.select(
            "replica",
            *NODE_KEY,
            "length",
            problem.alias("problem"),
            *record_columns,
            repair_from,
        )
        return findings.filter("problem IS NOT NULL")

    def _disagreeing(self, nodes: DataFrame) -> DataFrame:
        all_match = (size(collect_set("replica")) == len(self.replicas)) & (
            F.min("digest") == F.max("digest")
        )
        return checkpoint(
            nodes.groupBy(*NODE_KEY)
            .agg(all_match.alias("agree"))
            .filter("NOT agree")
            .select(*NODE_KEY)
        )


def list_replica_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the input files for :meth:`MerkleTrees.build`, given a mapping of replica name to folder."""
    listings = (
        warc.list_files(spark, folder).withColumn("replica", lit(name))
        for name, folder in folders.items()
    )
    return reduce(DataFrame.unionByName, listings)


def _parent_key_columns(level: int) -> list[Column]:
    return [
        F.expr(expr).alias(name)
        for expr, name in zip(_PARENT_KEY_EXPRS[level], _PARENT_KEY, strict=True)
    ]
