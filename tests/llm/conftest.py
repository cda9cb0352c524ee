import pytest
from pyspark.sql import DataFrame

from jobloom.llm import fingerprints, jaccard_join, passages, phrase_dedup, suffix_dedup
from tests.llm.corpus import Document, create_documents_df, make_edge_case_documents


@pytest.fixture(scope="session")
def rows() -> list[Document]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def documents(spark, rows, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    create_documents_df(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(documents) -> DataFrame:
    return documents.filter("length(text) < 0")


@pytest.fixture
def tiny_shards(monkeypatch, large_scale) -> None:
    """Lower size limits so a small corpus exercises large-scale code paths: many passes, tiles, shards and hot anchors."""
    monkeypatch.setattr(fingerprints, "BUCKET_POSTINGS", 400)
    monkeypatch.setattr(fingerprints, "MAX_FAN_OUT", 8)
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 3)
    monkeypatch.setattr(passages, "CROWDED_PASSAGES", 4)
    monkeypatch.setattr(phrase_dedup, "SHARD_WINDOWS", 300)
    monkeypatch.setattr(phrase_dedup, "SCAN_WORDS", 1_000)
    monkeypatch.setattr(suffix_dedup, "SHARD_SUFFIXES", 5_000)
