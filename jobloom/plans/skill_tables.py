"""Precomputed skill tables, so downstream queries do not have to read and split the skill lists."""

from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    nullif,
    posexplode,
    stack,
    struct,
)

from jobloom.functions.skills import split_skills
from jobloom.functions.text import normalize_text
from jobloom.operators.pruning import MAX_BROADCAST_KEYS, prefilter_by_keys
from jobloom.operators.skew import join_lookup
from jobloom.operators.stacking import union_by_name
from jobloom.plans.links import with_processed_at
from jobloom.plans.skill_sets import with_skills
from jobloom.plans.wide import copies
from jobloom.schemas import LINK_KEY
from jobloom.sources.keyed_table import CounterTable, KeyedTable
from jobloom.workspace import materialize, materialize_with_aggregates


def explode_skill_lists(skills: DataFrame) -> DataFrame:
    """Explode each skill list into one row per item, with its position, raw text and normalized ``skill``."""
    exploded = skills.select(
        *LINK_KEY, posexplode(split_skills("job_skills")).alias("index", "piece")
    )
    return exploded.select(
        *LINK_KEY,
        (col("index") + 1).alias("piece_no"),
        "piece",
        nullif(normalize_text("piece"), lit("")).alias("skill"),
    )


def title_skill_counts(wide_df: DataFrame) -> DataFrame:
    """Count the occurrences of each unnormalized skill per full job title."""
    return (
        wide_df.dropna(subset="job_title")
        .withColumn("skill", explode(split_skills("job_skills")))
        .groupBy("job_title", "skill")
        .agg(F.sum(copies(wide_df)).alias("skill_count"))
    )


class _LinkSnapshot(NamedTuple):
    """Snapshot of the stored titles and skill lists for a subset of links."""

    titles: DataFrame
    skills: DataFrame


class IncrementalSkillCounts:
    """Persisted link counts per current title and skill, updated incrementally with each batch.

    Each batch first records the old and new title of every link it changes. The counts for that
    version are derived from this change log, so the next call recovers from a failure between
    the two writes. Assumes that a link's skills never change.
    """

    def __init__(self, spark: SparkSession, folder: str, skills: DataFrame):
        self.skills = skills
        self.titles = KeyedTable(
            spark,
            f"{folder}/titles",
            "job_link string, processed_at timestamp, job_title string, former_title string",
            LINK_KEY,
        )
        self.counts = CounterTable(
            spark,
            f"{folder}/counts",
            "job_title string, skill string, link_count bigint",
            ["job_title", "skill"],
        )

    def apply(self, batch: DataFrame, snapshot: _LinkSnapshot | None = None) -> int:
        """Update the counts for a postings batch's new and retitled links, and return its version.

        Replaying a batch leaves the counts unchanged. If given, ``snapshot`` is read instead of the
        full tables; it must be up to date and cover the batch's links.
        """
        links = batch.select(*LINK_KEY)
        stored_titles = (
            prefilter_by_keys(snapshot.titles, links, LINK_KEY)
            if snapshot
            else self.titles.written(links)
        )
        latest_version = self.titles.write(self._moves(batch, stored_titles))
        for version in sorted(
            set(self.titles.versions()) - set(self.counts.versions())
        ):
            # A version left pending by an interrupted call may include links outside the snapshot.
            skills = (
                snapshot.skills
                if snapshot and version == latest_version
                else self.skills
            )
            self.counts.write(self._adjustments(version, skills), version)
        return latest_version

    def apply_all(self, batches: Iterable[DataFrame]) -> None:
        """Apply batches in order, scanning the stored titles and skill lists once per group of batches."""
        for group in batched(batches, self.titles.compact_every):
            titles, skills = self._excerpt(group)
            for batch in group:
                version = self.apply(batch, _LinkSnapshot(titles, skills))
                titles = titles.unionByName(self.titles.changes(version))

    def read(self) -> DataFrame:
        """Return the current ``link_count`` per ``job_title`` and ``skill``."""
        return self.counts.read()

    def _excerpt(self, batches: Sequence[DataFrame]) -> _LinkSnapshot:
        batch_links = union_by_name(*(batch.select(*LINK_KEY) for batch in batches))
        links, (n_links,) = materialize_with_aggregates(
            batch_links.dropna().distinct(), count("*")
        )
        tables = [
            self.titles.written(links),
            prefilter_by_keys(self.skills, links, LINK_KEY),
        ]
        if n_links > MAX_BROADCAST_KEYS:
            # There are too many links to prefilter the scans, so fall back to a semi join.
            tables = [join_lookup(df, links, LINK_KEY, "left_semi") for df in tables]
        return _LinkSnapshot(*map(materialize, tables))

    def _moves(self, batch: DataFrame, stored_titles: DataFrame) -> DataFrame:
        title_record = struct("processed_at", "job_title")
        incoming_titles = with_processed_at(batch).select(
            *LINK_KEY, title_record.alias("new")
        )
        return (
            union_by_name(
                incoming_titles,
                stored_titles.select(*LINK_KEY, title_record.alias("old")),
            )
            .groupBy(*LINK_KEY)
            .agg(F.max("new").alias("new"), F.max("old").alias("old"))
            .filter(col("old").isNull() | (col("new") > col("old")))
            .select(*LINK_KEY, "new.*", col("old.job_title").alias("former_title"))
        )

    def _adjustments(self, version: int, skills: DataFrame) -> DataFrame:
        retitled = self.titles.changes(version).filter(
            ~col("job_title").eqNullSafe(col("former_title"))
        )
        # The first version is a full load, so prefiltering would drop almost no skill lists.
        affected_skills = (
            prefilter_by_keys(skills, retitled, LINK_KEY) if version else skills
        )
        deltas = stack(lit(2), "job_title", lit(1), "former_title", lit(-1))
        return (
            with_skills(
                retitled.drop("processed_at"), affected_skills, one_per_link=True
            )
            .select("skill", deltas.alias("job_title", "step"))
            .dropna(subset="job_title")
            .groupBy("job_title", "skill")
            .agg(F.sum("step").alias("link_count"))
            .filter(col("link_count") != 0)
        )
