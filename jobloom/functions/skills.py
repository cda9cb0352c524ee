"""Parse comma-separated skill lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    lit,
    lower,
    ltrim,
    split,
    transform,
)


def split_skills(skill_list: Column | str, trim: bool = False) -> Column:
    """Split a skill list on commas, preserving empty and duplicate entries.

    If ``trim`` is set, strip leading and trailing spaces from each entry.
    """
    skills = split(skill_list, ",")
    return transform(skills, lambda skill: F.trim(skill)) if trim else skills


def clean_skills(skill_list: Column | str) -> Column:
    """Return the distinct, non-empty skills in a list, trimmed and lowercased."""
    return array_except(split_skills(lower(skill_list), trim=True), array(lit("")))


def has_any_skill(skill_list: Column | str) -> Column:
    """Check whether a skill list contains anything other than commas and spaces."""
    return ltrim(skill_list, lit(" ,")) != ""
