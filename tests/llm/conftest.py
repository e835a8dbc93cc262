import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Rows:
    documents = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )
