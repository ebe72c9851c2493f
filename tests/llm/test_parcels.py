"""Test that packed messages preserve values and order, using Spark-compatible arrays."""

import numpy as np
import pyarrow as pa

from barloom.llm.parcels import pack_messages, message_schema, unpack_messages

TASKS, ROWS = 23, 200
SCHEMA = message_schema(number=pa.int64(), size=pa.int32())


def test_round_trip_preserves_order_with_one_row_per_sender_receiver_pair():
    rng = np.random.default_rng(0)
    sent = []
    tables = []
    for sender in range(TASKS):
        receivers = rng.integers(TASKS, size=ROWS)
        sizes = rng.integers(9, size=ROWS)
        tables.append(
            pack_messages(SCHEMA, sender, receivers, number=np.arange(ROWS), size=sizes)
        )
        sent += zip([sender] * ROWS, receivers, range(ROWS), sizes)
    assert max(map(len, tables)) <= TASKS

    messages = pa.concat_tables(reversed(tables))
    received = []
    for receiver in range(TASKS):
        receiver_messages = messages.filter(messages["receiver"].to_numpy() == receiver)
        senders, numbers, sizes = unpack_messages(receiver_messages, "number", "size")
        received += zip(senders, [receiver] * len(senders), numbers, sizes)
    assert sorted(received, key=lambda row: row[:2]) == sorted(sent)


def test_spark_reads_messages_as_typed_arrays(spark):
    df = spark.createDataFrame(
        pack_messages(SCHEMA, 7, np.array([2, 1, 2]), number=np.array([5, 6, 4]))
    )
    assert df.dtypes[2:] == [("number", "array<bigint>"), ("size", "array<int>")]
    assert df.collect() == [(7, 1, [6], None), (7, 2, [5, 4], None)]


def test_empty_input_produces_no_messages():
    messages = pack_messages(
        SCHEMA, 0, np.empty(0, np.int64), size=np.empty(0, np.int32)
    )
    assert len(messages) == 0 and [
        len(column) for column in unpack_messages(messages, "size")
    ] == [0, 0]
