"""Shuffle cost of removing byte sequences that occur in earlier documents."""

from jobloom.llm.copies import DistinctTexts
from jobloom.llm.passages import ByteWindows, find_candidate_passages
from jobloom.llm.suffix_dedup import SHARD_SUFFIXES, remove_seen_bytes
from tests.llm import brute_force
from tests.llm.corpus import replace_words, create_documents_df, generate_prose


def test_duplicate_passage_is_shuffled_once(spark, measure):
    # Synthetic pairs of near-duplicate documents.
    rows = [
        (seed, replace_words(generate_prose(seed // 2, 400), seed, 3))
        for seed in range(60)
    ]
    documents = create_documents_df(spark, rows)
    n_candidates = find_candidate_passages(
        DistinctTexts(documents), ByteWindows(50), SHARD_SUFFIXES, within_texts=False
    ).count()
    metrics = measure(
        lambda: remove_seen_bytes(documents).select("doc_id", "dedup.kept")
    )
    assert sorted(metrics.result) == [
        (doc_id, retained)
        for doc_id, _, retained in brute_force.deduplicate_bytes(rows, 50)
    ]
    assert metrics.shuffled_rows < 1.2 * n_candidates
