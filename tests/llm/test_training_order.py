from __future__ import annotations

import zlib
from glob import glob

import numpy as np
import pytest

from shoplens.llm import tokenizer, training_order

LENGTH = 32


def read_shards(folder: str) -> list[np.ndarray]:
    """Records of each shard, read as a plain fixed-stride file."""
    shards = []
    for path in sorted(glob(f"{folder}/shard=*/part-*"), key=lambda p: int(p.split("=")[1].split("/")[0])):
        records = np.fromfile(path, np.uint8).reshape(-1, training_order.stride(LENGTH))
        assert (records[:, -1] == ord("\n")).all()
        shards.append(np.ascontiguousarray(records[:, :-1]).view("<u2"))
    return shards


@pytest.mark.parametrize("table", ["sample_docs", "odd_docs"])
def test_shards_hold_every_text_in_shuffled_order(request, spark, tmp_path, table):
    docs = request.getfixturevalue(table).coalesce(1).sortWithinPartitions("doc_id", "text")
    folder = str(tmp_path / "shards")
    training_order.write_shards(docs, folder, LENGTH, shard_text_bytes=100_000)
    shards = read_shards(folder)
    records = np.concatenate(shards)
    assert len(shards) > 1

    encoding = tokenizer.load_encoding(tokenizer.default_rank_file())
    stream = [id_ for row in docs.collect()
              for id_ in [*encoding.encode_ordinary(row.text or ""), encoding.n_vocab]]
    stream += [encoding.n_vocab] * (-len(stream) % LENGTH)
    in_order = np.array(stream, np.uint16).reshape(-1, LENGTH)
    assert sorted(map(bytes, records)) == sorted(map(bytes, in_order))
    assert (records != in_order).any()

    index = sorted(training_order.read_index(spark, folder, LENGTH).collect())
    assert [row.slot for row in index] == list(range(len(records)))
    assert [row.crc32 for row in index] == [zlib.crc32(record.tobytes()) for record in records]


def test_no_documents(spark, no_docs, tmp_path):
    training_order.write_shards(no_docs, str(tmp_path / "none"))
    assert training_order.read_index(spark, str(tmp_path / "none")).collect() == []
