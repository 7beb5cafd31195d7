"""Token id shards stored in training order, so a trainer can read them sequentially and resume at any point."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, coalesce, col, expr, lit

from reviewlake.llm import ragged, token_ids
from reviewlake.llm.feistel import FeistelPermutation
from reviewlake.llm.ledger import ROW_KEY, add_prefix_sum, join_by_row_key, row_key
from reviewlake.llm.task_files import create_file, resolve_empty_output_uri, open_file
from reviewlake.sources.files import StoragePath
from reviewlake.workspace import checkpoint

INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, doc_ids array<bigint>, "
    "checksum string"
)
_FRAGMENT_SCHEMA = "slot bigint, position bigint, doc_id bigint, tokens binary"
_READ_BATCH_SEQUENCES = 512


@dataclass(frozen=True)
class ShardLayout:
    """Shard format settings. ``end_id`` ends each document and pads the last sequence; ``key`` seeds the order."""

    end_id: int
    key: str = "epoch-0"
    sequence_tokens: int = 2048
    shard_sequences: int = 8192
    token_bytes: int = 2

    def __post_init__(self) -> None:
        if min(self.sequence_tokens, self.shard_sequences) < 1:
            raise ValueError("sequences and shards cannot be empty")
        if (
            not 0
            <= self.end_id
            <= np.iinfo(token_ids.token_id_dtype(self.token_bytes)).max
        ):
            raise ValueError(f"end_id does not fit {self.token_bytes} unsigned bytes")

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.token_bytes


@dataclass(frozen=True)
class ShardedDataset:
    """A complete folder of shards. Slot ``s`` is record ``s % shard_sequences`` of shard ``s // shard_sequences``."""

    folder: str
    layout: ShardLayout
    tokens: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedDataset:
        """Open a dataset from its manifest. The manifest is written last, so this fails for an incomplete write."""
        manifest = spark.read.json(f"{folder}/manifest").first().asDict()
        total_tokens = manifest.pop("tokens")
        return cls(
            StoragePath(spark, folder).uri, ShardLayout(**manifest), total_tokens
        )

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.layout.sequence_tokens)

    @property
    def count(self) -> int:
        return -(-self.sequences // self.layout.shard_sequences)

    @property
    def order(self) -> FeistelPermutation:
        """The invertible permutation that maps a sequence's index in the corpus to its slot."""
        return FeistelPermutation(self.sequences, self.layout.key)

    def path(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:07d}.bin"

    def slots(self, shard_id: int) -> range:
        first_slot = shard_id * self.layout.shard_sequences
        return range(
            first_slot, min(first_slot + self.layout.shard_sequences, self.sequences)
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Read each slot's sequence, shard, byte offset, unpadded token count, document ids and XXH64 checksum."""
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Read ``slot`` and ``token_ids`` in slot order, starting at ``first_slot``. Earlier slots are not scanned."""
        first_shard = min(first_slot // self.layout.shard_sequences, self.count)
        shard_ids = spark.range(
            first_shard, self.count, numPartitions=max(1, self.count - first_shard)
        )
        return shard_ids.mapInArrow(
            partial(_read_shards, shards=self, first_slot=first_slot),
            "slot long, token_ids array<int>",
        )


def write_shards(
    encoded_docs: DataFrame, folder: str, layout: ShardLayout
) -> ShardedDataset:
    """Write documents (``doc_id``, ``token_ids``) to an empty ``folder`` as permuted fixed-length sequences.

    Documents are concatenated in id order and split into sequences. A keyed Feistel permutation assigns each sequence
    a slot without a lookup table or sort. Tokens are repartitioned by slot range, and each partition writes one shard;
    an extra shuffle occurs if the table of document offsets is too large to broadcast. The output bytes do not depend
    on the input partitioning. ``encoded_docs`` is evaluated twice (once to count tokens), so stage it first if disk is
    cheaper than tokenising again.

    ``token_ids`` is an array of ints, or binary packed at ``layout.token_bytes`` per id. A null or empty value adds
    only ``end_id``, and long documents span as many sequences as needed. Duplicate rows are all written. Null ids sort
    first, and a hash of the tokens breaks ties between equal ids. Other columns are ignored. Empty input produces no
    shards and an empty index.
    """
    spark = encoded_docs.sparkSession
    folder = resolve_empty_output_uri(spark, folder)
    keyed_docs = encoded_docs.select(
        *row_key("doc_id", "token_ids"), col("doc_id").cast("bigint"), "token_ids"
    )
    if dict(keyed_docs.dtypes)["token_ids"] == "binary":
        token_count = expr(f"octet_length(token_ids) div {layout.token_bytes}")
    else:
        token_count = array_size(array_compact("token_ids"))
    keyed_docs = keyed_docs.withColumn("size", coalesce(token_count, lit(0)) + 1)

    doc_sizes = keyed_docs.groupBy("doc_id", *ROW_KEY).agg(
        F.count("*").alias("copies"), F.sum("size").alias("tokens")
    )
    doc_offsets, total_tokens = add_prefix_sum(
        checkpoint(doc_sizes), ["doc_id", *ROW_KEY], "tokens", "start"
    )
    shards = ShardedDataset(folder, layout, total_tokens)

    starts = expr(
        "explode(sequence(start, start + (copies - 1) * size, bigint(size)))"
    ).alias("start")
    docs_with_offsets = join_by_row_key(
        keyed_docs, doc_offsets.select(*ROW_KEY, "copies", "start")
    ).select("doc_id", "token_ids", starts)
    fragments = docs_with_offsets.mapInArrow(
        partial(_split_at_sequence_boundaries, shards=shards), _FRAGMENT_SCHEMA
    )
    partitioned = fragments.repartitionById(
        max(1, shards.count), expr(f"int(slot div {layout.shard_sequences})")
    )
    partitioned.mapInArrow(
        partial(_write_shard, shards=shards), INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    manifest_cols = [
        lit(value).alias(name)
        for name, value in {**asdict(layout), "tokens": total_tokens}.items()
    ]
    spark.range(1, numPartitions=1).select(*manifest_cols).write.json(
        f"{folder}/manifest"
    )
    return shards


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], shards: ShardedDataset
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and tag each fragment with its slot and position within that slot."""
    layout = shards.layout
    seq_len = shards.layout.sequence_tokens
    for batch in batches:
        ids, offsets = token_ids.unpack(batch["token_ids"], layout.token_bytes)
        starts = batch["start"].to_numpy()
        ends = starts + np.diff(offsets) + 1
        fragment_offsets = ragged.sizes_to_offsets(
            (ends - 1) // seq_len - starts // seq_len + 1
        )
        doc_indices = ragged.parent_indices(fragment_offsets)
        sequence_ids = starts[doc_indices] // seq_len + ragged.local_indices(
            fragment_offsets
        )
        fragment_starts = np.maximum(starts[doc_indices], sequence_ids * seq_len)
        sizes = (
            np.minimum(ends[doc_indices], (sequence_ids + 1) * seq_len)
            - fragment_starts
        )
        tokens = token_ids.pack(
            np.insert(ids, offsets[1:], layout.end_id),
            ragged.sizes_to_offsets(sizes),
            layout.token_bytes,
        )
        location_cols = {
            "slot": shards.order.forward(sequence_ids),
            "position": fragment_starts % seq_len,
        }
        yield pa.record_batch(
            {
                **location_cols,
                "doc_id": batch["doc_id"].take(doc_indices),
                "tokens": tokens,
            }
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], shards: ShardedDataset
) -> Iterator[pa.RecordBatch]:
    """Write this partition's fragments as a single shard and yield its index rows."""
    if not shards.count:
        return
    layout = shards.layout
    seq_len = shards.layout.sequence_tokens
    records = np.full(
        (len(shards.slots(0)), seq_len),
        layout.end_id,
        token_ids.token_id_dtype(layout.token_bytes),
    )
    metadata_batches, received_tokens = [], 0
    for batch in batches:
        ids, offsets = token_ids.unpack(batch["tokens"], layout.token_bytes)
        received_tokens += len(ids)
        write_offsets = (
            batch["slot"].to_numpy() % layout.shard_sequences * seq_len
            + batch["position"].to_numpy()
        )
        for write_offset, fragment in zip(
            write_offsets.tolist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            records.ravel()[write_offset : write_offset + len(fragment)] = fragment
        metadata_batches.append(
            batch.drop_columns("tokens").take(np.arange(len(batch)))
        )

    fragments = pa.concat_batches(metadata_batches).sort_by(
        [("slot", "ascending"), ("position", "ascending")]
    )
    shard_id = fragments["slot"][0].as_py() // layout.shard_sequences
    slots = np.array(shards.slots(shard_id))
    sequence_ids, records = shards.order.backward(slots), records[: len(slots)]
    token_counts = np.minimum(seq_len, shards.tokens - sequence_ids * seq_len)
    if received_tokens != token_counts.sum():
        raise RuntimeError(
            f"Shard {shard_id} is incomplete: the documents changed after they were counted."
        )
    with create_file(shards.path(shard_id)) as file:
        file.write(records.data)
    fragment_counts = np.bincount(fragments["slot"].to_numpy() - slots[0])
    yield pa.record_batch(
        {
            "slot": slots,
            "sequence": sequence_ids,
            "shard": np.full(len(slots), shard_id),
            "byte_offset": slots % layout.shard_sequences * layout.stride,
            "n_tokens": token_counts,
            "doc_ids": ragged.to_list_array(
                fragments["doc_id"], ragged.sizes_to_offsets(fragment_counts)
            ),
            "checksum": [xxhash.xxh64_hexdigest(record) for record in records],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], shards: ShardedDataset, first_slot: int
) -> Iterator[pa.RecordBatch]:
    layout = shards.layout
    for shard_id in (value for batch in batches for value in batch["id"].to_pylist()):
        slots = shards.slots(shard_id)
        num_skipped = max(0, first_slot - slots.start)
        with open_file(shards.path(shard_id)) as file:
            file.seek(min(num_skipped, len(slots)) * layout.stride)
            for start in range(num_skipped, len(slots), _READ_BATCH_SEQUENCES):
                batch_slots = np.array(slots[start : start + _READ_BATCH_SEQUENCES])
                ids = np.frombuffer(
                    file.read(len(batch_slots) * layout.stride),
                    token_ids.token_id_dtype(layout.token_bytes),
                )
                offsets = np.arange(len(batch_slots) + 1) * layout.sequence_tokens
                yield pa.record_batch(
                    {
                        "slot": batch_slots,
                        "token_ids": ragged.to_list_array(
                            ids.astype(np.int32), offsets
                        ),
                    }
                )
