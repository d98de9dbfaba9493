import numpy as np
import pyarrow as pa

from tillbook.llm.holders import (
    CHUNK_SCHEMA,
    HOLDERS_DTYPE,
    encode_chunk,
    decode_chunk,
    map_with_holders,
    materialize_chunks,
)
from tillbook.llm.shuffles import interim_tables


def test_resolves_holders_for_each_hash_across_chunks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.holders._HASHES_PER_BUCKET", 20)
    rng = np.random.default_rng(5)
    hash_pool = rng.integers(-(2**63), 2**63 - 1, 200)
    entries = [
        (rng.choice(hash_pool, n), rng.integers(-4, 4, n), rng.integers(99, size=n))
        for n in (150, 0, 1, 250)
    ]
    chunks_df = spark.createDataFrame(
        pa.concat_tables(pa.table(encode_chunk(*entry)) for entry in entries),
        CHUNK_SCHEMA,
    )

    def to_columns(chunk, holders):
        return {
            "hash": decode_chunk(chunk)[0],
            **{name: holders[name].copy() for name in HOLDERS_DTYPE.names},
        }

    with interim_tables(spark) as materialize:
        schema = "hash bigint, position int, source_id bigint, n_rows bigint, is_shared boolean"
        actual = map_with_holders(
            materialize_chunks(chunks_df, materialize), to_columns, schema, materialize
        ).collect()
    hashes, doc_ids, positions = map(np.concatenate, zip(*entries))
    expected = []
    for hash_value in hashes:
        holder_ids = doc_ids[hashes == hash_value]
        holder_positions = positions[hashes == hash_value]
        shared_stats = (
            holder_positions[holder_ids == holder_ids.min()].max(),
            holder_ids.min(),
            len(holder_ids),
            True,
        )
        expected.append(
            (
                hash_value,
                *(
                    shared_stats
                    if holder_ids.min() < holder_ids.max()
                    else (0, 0, 0, False)
                ),
            )
        )
    assert sorted(map(tuple, actual)) == sorted(expected)
