import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedmend.llm import jobs
from feedmend.llm.token_files import (
    TokenFile,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    to_multiset,
    edge_case_rows,
    generate_text,
    table,
    token_ids,
)

SMALL_OPTIONS = {
    "sequence_length": 64,
    "sequences_per_batch": 5,
    "text_bytes_per_file": 20_000,
}


def test_sample_documents_read_back_in_order(spark, sample_dir, sample_rows):
    expected, start = [], 0
    for doc_id, text in sample_rows:
        ids = np.array(token_ids(text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.stored_token_ids(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(spark, tmp_path, end_id):
    output_dir = str(tmp_path / "with space")
    write_token_files(
        table(spark, edge_case_rows()), output_dir, end_id, **SMALL_OPTIONS
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == to_multiset(
        (doc_id, *token_ids(text, end_id)) for doc_id, text in edge_case_rows()
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in edge_case_rows() if i is not None),
    ]
    assert [row.start for row in actual[1:]] == np.cumsum(
        [len(row.ids) // 4 for row in actual[:-1]]
    ).tolist()


def test_sequences_are_zero_copy_views_of_arrow_ipc_stream(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(150)]
    manifest = (
        write_token_files(table(spark, rows[::-1]), str(tmp_path), 2, **SMALL_OPTIONS)
        .orderBy("part")
        .collect()
    )
    assert len(manifest) > 2
    token_stream = []
    for entry in manifest:
        assert entry.first_token == len(token_stream)
        arrow_table = pa.ipc.open_stream(tmp_path / entry.file).read_all()
        assert arrow_table.schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
        with TokenFile(str(tmp_path / entry.file), entry.batch_offsets) as file:
            allocated = pa.total_allocated_bytes()
            sequences = [
                file.sequence(index) for index in reversed(range(entry.n_sequences))
            ][::-1]
            assert pa.total_allocated_bytes() <= allocated and not any(
                ids.flags.owndata for ids, _ in sequences
            )
            assert [ids.tolist() for ids, _ in sequences] == arrow_table[
                "input_ids"
            ].to_pylist()
            token_stream += [
                token_id
                for ids, mask in sequences
                for token_id in ids[mask.to_pylist()].tolist()
            ]
    assert token_stream == [
        token_id for _, text in rows for token_id in token_ids(text, 2)
    ]


def test_ignores_orphaned_files_and_rejects_overwrite(spark, tmp_path):
    input_df = table(spark, [(1, "only text")])
    file_name = write_token_files(input_df, str(tmp_path), 2).first().file
    shutil.copy(tmp_path / file_name, tmp_path / "part-0000000-lost.arrows")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(input_df, str(tmp_path), 2)


def test_empty_table(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path), 2).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_sequences_support_random_access_across_files(spark, tmp_path):
    df = table(spark, [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)])
    output_dir = str(tmp_path)
    manifest = write_token_files(
        df,
        output_dir,
        2,
        sequence_length=32,
        sequences_per_batch=4,
        text_bytes_per_file=4_000,
    )
    sequences = TokenSequences(output_dir)
    assert manifest.count() > 2 and len(sequences) == sum(
        entry.n_sequences for entry in manifest.collect()
    )

    unpadded = b"".join(
        ids[mask.to_pylist()].astype("<u4").tobytes() for ids, mask in list(sequences)
    )
    assert unpadded == b"".join(
        row.ids for row in sorted(read_token_files(spark, output_dir).collect())
    )
    last, _ = sequences[-1]
    assert len(last) == 32 and not last.flags.owndata
