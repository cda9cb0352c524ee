SELECT skill, skill_count, place::INT AS place FROM searched_skills WHERE place <= 100
