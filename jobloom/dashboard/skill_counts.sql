SELECT skill, skill_count FROM searched_skills
