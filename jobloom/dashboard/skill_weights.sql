SELECT skill, skill_count, skill_count / max(skill_count) OVER () AS weight
FROM searched_skills WHERE place <= 100
