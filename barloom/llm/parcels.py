"""Pack NumPy columns into messages: rows of typed arrays, one per (sender, receiver) pair.

Shuffling a separate row for every few bytes of text would cost far more than the text itself.
"""

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import from_lists, runs, to_lists


def message_schema(**element_types: pa.DataType) -> pa.Schema:
    """Build a schema with ``sender``, ``receiver`` and one array column per keyword argument."""
    array_fields = {name: pa.list_(dtype) for name, dtype in element_types.items()}
    return pa.schema({"sender": pa.int64(), "receiver": pa.int64()} | array_fields)


def pack_messages(
    schema: pa.Schema, sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack values into one row per receiver, in ascending receiver order.

    Value order is preserved within each row, and omitted columns are null.
    """
    order = np.argsort(receivers, kind="stable")
    starts, counts = runs(receivers[order])
    data = dict.fromkeys(schema.names, pa.nulls(len(starts)))
    data |= {
        "sender": np.full(len(starts), sender),
        "receiver": receivers[order[starts]],
    }
    data |= {name: to_lists(values[order], counts) for name, values in columns.items()}
    return pa.table(data).cast(schema)


def unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the sender of each value, followed by the flattened values of each named column."""
    columns, counts = zip(*(from_lists(messages[name]) for name in names))
    return [np.repeat(messages["sender"].to_numpy(), counts[0]), *columns]
