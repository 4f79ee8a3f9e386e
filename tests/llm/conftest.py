import pytest

from tests.helpers import large_data_plans
from tests.llm import corpus

# Lowered thresholds that force small corpora through the large-corpus code paths.
LARGE_CORPUS_LIMITS = {
    "blocks.BLOCK_BYTES": 6_000,
    "blocks.RECORDS_PER_SHARD": 1_500,
    "parcels.FAN_OUT": 4,
    "jaccard.TILE_SETS": 6,
    "jaccard.COLUMNS_PER_PRODUCT": 16,
    "exact_dedup.DIGESTS_PER_SHARD": 20,
    "mixing.MIN_STRATUM_BITS": 2,
}


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.table(spark, corpus.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.table(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return corpus.load_sample_rows(sample_dir)


@pytest.fixture
def as_if_huge(monkeypatch):
    for name, limit in LARGE_CORPUS_LIMITS.items():
        monkeypatch.setattr(f"tripline.llm.{name}", limit)
    with large_data_plans():
        yield
