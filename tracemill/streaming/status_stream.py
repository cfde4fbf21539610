"""Online order status: requested transitions applied as they arrive.

State kept for each order holds the current status, the highest sequence number
processed and the request ids already seen. Within a micro-batch an order's
requests apply in (seq, request_id) order; a request arriving in a later
batch with a sequence number at or below the highest processed one is
reported as stale and changes nothing. A repeated request id is reported
once. Audit rows go to a parquet sink (exactly once with the checkpoint).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracemill.operators.lifecycle import ALLOWED_TRANSITIONS, START_STATUS
from tracemill.streaming.common import read_table_stream, run_until_caught_up

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("to_status", T.StringType()), T.StructField("context", T.StringType()),
])
AUDIT_SCHEMA = ("request_id long, order_id long, seq long, from_status string, to_status string, "
                "accepted boolean, status_after string, stale boolean")
STATE_SCHEMA = "order_ids array<long>, statuses array<string>, max_seqs array<long>, seen array<array<long>>"
_NEIGHBOUR_BITS = 6     # 64 orders of neighbouring ids share a group, since each group costs milliseconds


def apply_requests(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    orders = {o: (status, max_seq, set(seen)) for o, status, max_seq, seen in zip(*state.get)} if state.exists else {}
    rows = pd.concat(list(batches), ignore_index=True)
    out = []
    cols = [rows[c].tolist() for c in ("order_id", "seq", "request_id", "to_status")]
    requests = sorted(zip(*cols), key=lambda r: r[:3])
    for oid, of_order in itertools.groupby(requests, key=lambda r: int(r[0])):
        status, max_seq, seen = orders.get(oid, (START_STATUS, None, set()))
        batch_max = max_seq
        for _, seq, rid, to_status in of_order:
            rid, seq = int(rid), int(seq)
            if rid in seen:
                continue
            seen.add(rid)
            if max_seq is not None and seq <= max_seq:
                out.append((rid, oid, seq, status, to_status, False, status, True))
                continue
            ok = to_status in ALLOWED_TRANSITIONS.get(status, [])
            before = status
            if ok:
                status = to_status
            out.append((rid, oid, seq, before, to_status, ok, status, False))
            batch_max = seq if batch_max is None else max(batch_max, seq)
        orders[oid] = (status, batch_max, seen)
    state.update((list(orders), [o[0] for o in orders.values()], [o[1] for o in orders.values()],
                  [sorted(o[2]) for o in orders.values()]))
    yield pd.DataFrame(out, columns=["request_id", "order_id", "seq", "from_status", "to_status", "accepted",
                                     "status_after", "stale"])


def start_status_audit(spark: SparkSession, source_folder: str, out_dir: str, name: str | None = "status_requests",
                       max_files_per_trigger: int | None = None):
    base = out_dir.rstrip("/")
    stream = read_table_stream(spark, source_folder, name, REQUEST_SCHEMA, max_files_per_trigger)
    stream = stream.withColumn("neighbours", F.shiftright("order_id", _NEIGHBOUR_BITS))
    audit = stream.groupBy("neighbours").applyInPandasWithState(
        apply_requests, AUDIT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (audit.writeStream.format("parquet").option("path", f"{base}/audit")
            .option("checkpointLocation", f"{base}/checkpoint").outputMode("append")
            .trigger(availableNow=True).start())


def status_audit_stream(spark: SparkSession, source_folder: str, out_dir: str,
                        name: str | None = "status_requests") -> DataFrame:
    run_until_caught_up(start_status_audit(spark, source_folder, out_dir, name))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/audit")
