"""A directory of raw token ids with constant-time lookup by document id.

``shards/*.bin``
    Raw little-endian token ids, 16-bit if the vocabulary allows and 32-bit otherwise. Read in
    manifest order, the shards hold the documents sorted by ascending id.
``index/*.mph``
    One minimal perfect hash per index partition: the pilot table, then one slot per document with
    its id fingerprint, shard, length and offset. The fingerprint is the id's XXH64, which is
    bijective on 64-bit integers, so lookups have no false positives.
``catalog/``
    A Parquet table of the stored documents, since the index cannot enumerate its keys.
``manifest.json``
    The token id dtype and the committed files. It is written last.

Executors include the task attempt id in file names, so a failed or retried task leaves at worst
orphan files that the manifest does not reference.
"""

import json
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tablework.llm import perfect_hash
from tablework.llm.batches import SLICE_BYTES, to_bytes_and_offsets, slice_batches
from tablework.llm.perfect_hash import PILOT_TYPE
from tablework.llm.tokenizing import (
    TOKEN_ID_TYPE,
    EncodeFn,
    get_max_token_id,
    broadcast_encoder,
)
from tablework.session import create_literal_df, get_task_count
from tablework.sources.storage import StoragePath, resolve_arrow_filesystem

TOKENS_PER_SHARD = 2**28
KEYS_PER_INDEX = 100_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)
_SPARK_HASH_SEED = 42
# Reading through a gap of up to this many ids is cheaper than another object store request.
_MAX_READ_GAP_IDS = 16_384
_CATALOG_SCHEMA = "doc_id bigint, shard string, offset bigint, n_tokens bigint"
_ADDRESS_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_SHARD_NUMBER_SCHEMA = "number bigint, shard string"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    keys_per_index: int = KEYS_PER_INDEX,
) -> "TokenStore":
    """Tokenize each (doc_id, text) row, append ``end_id`` and write the ids to a new directory.

    A shard is closed once it reaches ``tokens_per_shard``; documents never span shards. A null or
    empty text is stored as just the end id. Every row is stored and listed in the catalog, but only
    the first row of a duplicate id is indexed. Rows with a null id sort last and cannot be looked
    up. Other columns are ignored. Empty input produces an empty store.
    """
    if min(tokens_per_shard, keys_per_index) < 1:
        raise ValueError("tokens_per_shard and keys_per_index must be at least 1")
    spark = docs.sparkSession
    store_dir = StoragePath(docs.sparkSession, path)
    if store_dir.children():
        raise FileExistsError(f"{path} is not empty")
    for name in ("shards", "index"):
        StoragePath(spark, f"{path}/{name}").make_folder()
    id_type = (
        "<u2"
        if max(get_max_token_id(tokenizer_path), end_id) < 2**16
        else TOKEN_ID_TYPE.str
    )

    # Sort before tokenizing, or sampling the range boundaries would tokenize the texts twice. The
    # source partition breaks ties, which lets a heavily skewed id span multiple tasks.
    sort_keys = asc_nulls_last("doc_id"), "origin"
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "spark_partition_id() AS origin"
    )
    sorted_docs = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    encode = broadcast_encoder(spark, tokenizer_path, end_id)
    write_shards = partial(
        _write_shards, store_dir.uri(), encode, id_type, tokens_per_shard
    )
    sorted_docs.mapInArrow(write_shards, _CATALOG_SCHEMA).write.parquet(
        f"{path}/catalog"
    )

    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{path}/catalog")
    shard_sizes = dict(sorted(catalog.groupBy("shard").sum("n_tokens").collect()))
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": list(shard_sizes),
        "shard_starts": list(accumulate(shard_sizes.values(), initial=0)),
        "indexes": _write_indexes(
            catalog, store_dir.uri(), list(shard_sizes), keys_per_index
        ),
    }
    StoragePath(spark, f"{path}/manifest.json").create_with_text(json.dumps(manifest))
    return TokenStore(spark, path)


class TokenStore:
    """Reader for the committed token store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.manifest = json.loads(
            StoragePath(spark, f"{path}/manifest.json").read_text()
        )
        self._uri = StoragePath(spark, path).uri()

    def catalog(self) -> DataFrame:
        """Return the doc_id, ``shard``, ``offset`` and ``n_tokens`` of every stored row."""
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(f"{self.path}/catalog")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Uses three small reads and no Spark job."""
        fs, base_path = resolve_arrow_filesystem(self._uri)
        fingerprint = xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        key = np.array([fingerprint], np.uint64)
        indexes = self.manifest["indexes"]
        name, count = indexes[(fingerprint >> 1) % len(indexes)]
        if not count:
            return None
        with fs.open_input_file(f"{base_path}/index/{name}") as index:
            pilot = _read_array(
                index, PILOT_TYPE, perfect_hash.compute_buckets(key, count)[0]
            )
            slot_index = perfect_hash.compute_slots(key, pilot, count)[0]
            (slot,) = _read_array(
                index, _SLOT_DTYPE, slot_index, skip=_get_pilot_table_size(count)
            )
        if slot["fingerprint"] != fingerprint:
            return None
        name = self.manifest["shards"][slot["shard"]]
        with fs.open_input_file(f"{base_path}/shards/{name}") as shard:
            return _read_array(
                shard, self.manifest["id_type"], slot["offset"], slot["n_tokens"]
            )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Look up the distinct ids of ``doc_ids`` in the index and read the matching documents.

        Returns doc_id, its store-wide token offset ``start``, ``n_tokens``, and the token ``ids``
        packed as little-endian 32-bit integers.
        """
        return self._read_at(self._addresses(doc_ids))

    def read_all(self) -> DataFrame:
        """Read every stored row, with the same schema as :meth:`fetch`.

        Rows with a null id and later rows of a duplicate id are not indexed. Only their addresses
        are taken from the catalog.
        """
        catalog = self.catalog()
        indexed = _deduplicate_addresses(catalog).select("shard", "offset")
        unindexed = catalog.join(indexed, ["shard", "offset"], "left_anti")
        shard_numbers = create_literal_df(
            self.spark, enumerate(self.manifest["shards"]), _SHARD_NUMBER_SCHEMA
        )
        unindexed_addresses = unindexed.join(shard_numbers, "shard").select(
            "doc_id", "number", "offset", "n_tokens"
        )
        return self._read_at(self._addresses(catalog).union(unindexed_addresses))

    def _addresses(self, doc_ids: DataFrame) -> DataFrame:
        indexes = self.manifest["indexes"]
        keys = doc_ids.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        keys = keys.select("doc_id", *_build_index_key(len(indexes)))
        # With more tasks than index partitions, spread each partition's lookups over several tasks.
        readers_per_index = max(get_task_count(self.spark) // len(indexes), 1)
        reader_id = expr(
            f"part * {readers_per_index} + pmod(hash(doc_id), {readers_per_index})"
        )
        keys = _repartition_by_file(
            keys.withColumn("reader", reader_id),
            "reader",
            len(indexes) * readers_per_index,
        )
        look_up = partial(_look_up_addresses, self._uri, indexes)
        return keys.sortWithinPartitions("part").mapInArrow(look_up, _ADDRESS_SCHEMA)

    def _read_at(self, addresses: DataFrame) -> DataFrame:
        shards = self.manifest["shards"]
        sorted_addresses = _repartition_by_file(
            addresses, "shard", len(shards)
        ).sortWithinPartitions("shard", "offset")
        return sorted_addresses.mapInArrow(
            partial(_read_documents, self._uri, self.manifest), _DOCUMENT_SCHEMA
        )


def _deduplicate_addresses(catalog: DataFrame) -> DataFrame:
    first_address = F.min(struct("shard", "offset", "n_tokens")).alias("address")
    deduplicated = catalog.dropna(subset="doc_id").groupBy("doc_id").agg(first_address)
    return deduplicated.select("doc_id", "address.*")


def _build_index_key(n_partitions: int) -> tuple[Column, Column]:
    fingerprint = xxhash64("doc_id")
    partition_id = shiftrightunsigned(fingerprint, 1) % n_partitions
    return fingerprint.alias("fingerprint"), partition_id.cast("int").alias("part")


def _repartition_by_file(rows: DataFrame, number: str, files: int) -> DataFrame:
    n_tasks = min(max(files, 1), get_task_count(rows.sparkSession))
    return rows.repartitionById(n_tasks, col(number).cast("int"))


def _write_shards(
    uri: str,
    encode: EncodeFn,
    id_type: str,
    tokens_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (fs, base_path), task = resolve_arrow_filesystem(uri), TaskContext.get()
    shard_number = 0
    tokens_in_shard = tokens_per_shard
    with ExitStack() as stack:
        for docs in slice_batches(batches, "text"):
            doc_ids, ids = docs["doc_id"], encode(docs["text"])
            while len(ids):
                if tokens_in_shard >= tokens_per_shard:
                    stack.close()
                    name = f"{task.partitionId():08d}-{shard_number:06d}-{task.taskAttemptId()}.bin"
                    shard = stack.enter_context(
                        fs.open_output_stream(f"{base_path}/shards/{name}")
                    )
                    shard_number, tokens_in_shard = shard_number + 1, 0
                data, offsets = to_bytes_and_offsets(ids)
                starts = tokens_in_shard + offsets // TOKEN_ID_TYPE.itemsize
                n_docs = int(np.searchsorted(starts[:-1], tokens_per_shard))
                shard.write(data[: offsets[n_docs]].view(TOKEN_ID_TYPE).astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[:n_docs],
                        "shard": pa.repeat(name, n_docs),
                        "offset": starts[:n_docs],
                        "n_tokens": np.diff(starts[: n_docs + 1]),
                    }
                )
                doc_ids, ids, tokens_in_shard = (
                    doc_ids[n_docs:],
                    ids[n_docs:],
                    starts[n_docs],
                )


def _write_indexes(
    catalog: DataFrame, uri: str, shards: list[str], keys_per_index: int
) -> list[tuple[str | None, int]]:
    """Write the index partitions and return the file name and key count of each."""
    shard_numbers = {name: number for number, name in enumerate(shards)}

    def write_partition(partition: pa.Table) -> pa.Table:
        return _write_index(uri, shard_numbers, partition)

    n_partitions = catalog.count() // keys_per_index + 1
    keyed_addresses = _deduplicate_addresses(catalog).select(
        *_build_index_key(n_partitions), "shard", "offset", "n_tokens"
    )
    entries = _repartition_by_file(keyed_addresses, "part", n_partitions)
    written = entries.groupBy("part").applyInArrow(
        write_partition, "part bigint, name string, keys bigint"
    )
    index_files = {
        partition_id: (name, key_count)
        for partition_id, name, key_count in written.collect()
    }
    return [
        index_files.get(partition_id, (None, 0)) for partition_id in range(n_partitions)
    ]


def _write_index(
    uri: str, shard_numbers: dict[str, int], entries: pa.Table
) -> pa.Table:
    keys = entries["fingerprint"].to_numpy().view(np.uint64)
    count = entries.num_rows
    pilots = perfect_hash.find_pilots(keys)
    slot_indices = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, count)], count
    )
    slots = np.empty(count, _SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = keys
    slots["shard"][slot_indices] = [
        shard_numbers[name] for name in entries["shard"].to_pylist()
    ]
    for field in ("n_tokens", "offset"):
        slots[field][slot_indices] = entries[field].to_numpy()

    (fs, base_path), partition_id = (
        resolve_arrow_filesystem(uri),
        entries["part"][0].as_py(),
    )
    name = f"{partition_id:08d}-{TaskContext.get().taskAttemptId()}.mph"
    with fs.open_output_stream(f"{base_path}/index/{name}") as index:
        index.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [partition_id], "name": [name], "keys": [count]})


def _look_up_addresses(
    uri: str, indexes: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_filesystem(uri)

    @lru_cache(maxsize=1)
    def load_index(name: str, count: int) -> tuple[np.ndarray, np.ndarray]:
        with fs.open_input_file(f"{base_path}/index/{name}") as index:
            pilots = _read_array(
                index, PILOT_TYPE, 0, perfect_hash.get_bucket_count(count)
            )
            return pilots, _read_array(
                index, _SLOT_DTYPE, 0, count, skip=_get_pilot_table_size(count)
            )

    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for partition_id in np.unique(partition_ids):
            name, count = indexes[partition_id]
            if not count:
                continue
            pilots, slots = load_index(name, count)
            lookups = batch.filter(partition_ids == partition_id)
            keys = lookups["fingerprint"].to_numpy().view(np.uint64)
            pilots = pilots[perfect_hash.compute_buckets(keys, count)]
            slots = slots[perfect_hash.compute_slots(keys, pilots, count)]
            address = {
                field: slots[field].astype(np.int64)
                for field in ("shard", "offset", "n_tokens")
            }
            candidates = pa.record_batch({"doc_id": lookups["doc_id"], **address})
            yield candidates.filter(slots["fingerprint"] == keys)


def _read_documents(
    uri: str, manifest: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_filesystem(uri)
    for batch in batches:
        shards, offsets, lengths = (column.to_numpy() for column in batch.columns[1:])
        chunk_keys = list(zip(shards, np.cumsum(lengths) // SLICE_BYTES, strict=True))
        for (shard_number, _), group in groupby(
            range(len(batch)), chunk_keys.__getitem__
        ):
            rows = list(group)
            with fs.open_input_file(
                f"{base_path}/shards/{manifest['shards'][shard_number]}"
            ) as shard:
                ids = list(
                    _read_ranges(
                        shard, manifest["id_type"], offsets[rows], lengths[rows]
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": manifest["shard_starts"][shard_number] + offsets[rows],
                    "n_tokens": lengths[rows],
                    "ids": [
                        doc_tokens.astype(TOKEN_ID_TYPE).tobytes() for doc_tokens in ids
                    ],
                }
            )


def _read_ranges(
    source: pa.NativeFile, kind, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Read array ranges given in ascending order, coalescing nearby ranges into a single read."""
    ends = starts + lengths
    needs_new_read = (starts[1:] - ends[:-1] > _MAX_READ_GAP_IDS) | (
        np.diff(starts // SLICE_BYTES) > 0
    )
    for first, end in pairwise([0, *np.flatnonzero(needs_new_read) + 1, len(starts)]):
        values = _read_array(source, kind, starts[first], ends[end - 1] - starts[first])
        for i in range(first, end):
            yield values[starts[i] - starts[first] : ends[i] - starts[first]].copy()


def _get_pilot_table_size(key_count: int) -> int:
    return perfect_hash.get_bucket_count(key_count) * PILOT_TYPE.itemsize


def _read_array(
    source: pa.NativeFile, kind, start: int, count: int = 1, skip: int = 0
) -> np.ndarray:
    """Read ``count`` values from the array at byte offset ``skip``. Raises on a truncated file."""
    itemsize = np.dtype(kind).itemsize
    data = source.read_at(int(count) * itemsize, skip + int(start) * itemsize)
    return np.frombuffer(data, kind, int(count))
