"""Test that packed blocks compress high-cardinality keys well and round-trip losslessly."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.operators.packed import _ENCODINGS, _serialize_to_parquet, _pack_batches

EDGE_VALUES_BY_TYPE = {
    pa.string(): ["", " ", "é" * 300, "éa", "\0"],
    pa.float64(): [0.0, 5e-324, float("inf"), -1e308],
    pa.int32(): [-(2**31), 2**31 - 1, 0],
    pa.int64(): [-(2**63), 2**63 - 1, 0],
    pa.date32(): [date.min, date.max, date(1582, 10, 10)],
}


def unpacked(block: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block)).read()


def test_high_cardinality_keys_pack_smaller_than_dictionary_encoding():
    ids = np.arange(40_000)
    table = pa.table(
        {
            "order": [f"SO{1_000_000 + n // 2}" for n in ids],
            "buyer": ids * 3,
            "paid": ids % 7 == 0,
        }
    )
    batches = _pack_batches(
        table.append_column("_bucket", pa.array(ids // 10_000)).to_batches()
    )
    blocks = [batch["block"][0].as_py() for batch in batches]
    assert pa.concat_tables(map(unpacked, blocks)).equals(table)
    dictionary_encoded = pa.BufferOutputStream()
    pq.write_table(table, dictionary_encoded, compression="zstd")
    assert sum(map(len, blocks)) < dictionary_encoded.tell() / 4


@pytest.mark.parametrize("kind", _ENCODINGS, ids=str)
def test_every_encoding_round_trips_edge_values_and_nulls(kind):
    for values in [
        [*EDGE_VALUES_BY_TYPE[kind], None] * 200,
        EDGE_VALUES_BY_TYPE[kind][:1],
        [None],
        [None] * 300,
    ]:
        table = pa.table({"value": pa.array(values, kind)})
        for encoding in (None, *_ENCODINGS[kind]):
            assert unpacked(_serialize_to_parquet(table, {"value": encoding})).equals(
                table
            )
