"""Batched shuffle for large numbers of small records, such as one per word in a corpus.

Each shuffled Spark row has tens of bytes of overhead. To amortise it, all records from one document chunk to one
route (a logical partition) are compressed into a single packet row. Each route is then processed in one handler call.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from luxfield.llm.arrays import mix64, find_runs, bucketize_hashes

PACKET_SCHEMA = "address long, records int, payload binary"

# Bytes of input text per route. A task holds one route in memory at a time.
ROUTE_BYTES = 4 << 20


def route_count(spark: SparkSession, corpus_bytes: int) -> int:
    """Return a route count that keeps routes small and all cores busy. More routes would only fragment the packets."""
    return max(-(-corpus_bytes // ROUTE_BYTES), spark.sparkContext.defaultParallelism)


def build_records(
    layout: np.dtype, route: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from column values. Omitted fields default to 0."""
    records = np.zeros(len(route), layout)
    for name, values in {"route": route, **fields}.items():
        records[name] = values
    return records


def apply_per_address(
    df: DataFrame, handler: Callable[[int, pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Group rows by ``address`` and apply ``handler`` to each group.

    Addresses are assigned to partitions round-robin. With so few per partition, hashing would cause around 3x skew.
    """

    def process_group(key, group):
        return pa.Table.from_batches(
            [handler(key[1].as_py(), group.drop_columns("task"))]
        )

    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.withColumn(
        "task", (df["address"] % n_partitions).cast("int")
    ).repartitionById(n_partitions, "task")
    return partitioned_df.groupBy("task", "address").applyInArrow(process_group, schema)


class Exchange(NamedTuple):
    """Shuffles NumPy records into ``routes`` logical partitions by their ``route`` field.

    Each sender emits at most ``fan_out`` packets; otherwise packets would shrink to single records as the corpus
    grows. With more routes than that, the shuffle takes several hops, each resolving one more digit of the route.
    """

    routes: int
    fan_out: int = 8192

    def route_of(self, ids: np.ndarray) -> np.ndarray:
        """Hash ids uniformly to routes."""
        return bucketize_hashes(mix64(ids), self.routes)

    def pack(self, records: np.ndarray, sender_id: int) -> pa.RecordBatch:
        """Pack records into ``PACKET_SCHEMA`` rows. ``sender_id`` is a mostly unique id for the source chunk or route."""
        return _pack_records(
            records, self.strides()[0], int(self.route_of(np.array([sender_id]))[0])
        )

    def deliver(
        self,
        packets: DataFrame,
        layout: np.dtype,
        handler: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and return the output of ``handler(route, records)`` for every non-empty route."""
        for stride in self.strides()[1:]:
            packets = _process_packets(
                packets,
                layout,
                lambda address, records, s=stride: _pack_records(records, s, address),
                PACKET_SCHEMA,
            )
        return _process_packets(packets, layout, handler, schema)

    def strides(self) -> list[int]:
        """Return the number of consecutive routes still grouped together at each hop."""
        strides = [1]
        while strides[0] * self.fan_out < self.routes:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _pack_records(records: np.ndarray, stride: int, sender_id: int) -> pa.RecordBatch:
    """Build one packet per address. Bytes are transposed before compression, since most byte positions barely vary."""
    groups = records["route"] // stride
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(groups[order])
    raw = records.take(order).view(np.uint8).reshape(len(records), records.itemsize)
    payloads = [
        pa.compress(raw[start : start + n].T.copy(), "zstd", asbytes=True)
        for start, n in zip(starts, counts)
    ]
    addresses = groups[order[starts]].astype(np.int64) * stride + sender_id % stride
    columns = {
        "address": addresses,
        "records": counts.astype(np.int32),
        "payload": pa.array(payloads, pa.binary()),
    }
    return pa.record_batch(columns)


def _unpack_records(packets: pa.Table, layout: np.dtype) -> np.ndarray:
    counts = packets["records"].to_pylist()
    raw = np.empty((sum(counts), layout.itemsize), np.uint8)
    offset = 0
    for count, payload in zip(counts, packets["payload"]):
        byte_planes = pa.decompress(
            payload.as_buffer(), count * layout.itemsize, "zstd"
        )
        raw[offset : offset + count] = (
            np.frombuffer(byte_planes, np.uint8).reshape(-1, count).T
        )
        offset += count
    return raw.reshape(-1).view(layout)


def _process_packets(
    packets: DataFrame, layout: np.dtype, handler: Callable, schema: str
) -> DataFrame:
    return apply_per_address(
        packets,
        lambda address, group: handler(address, _unpack_records(group, layout)),
        schema,
    )
