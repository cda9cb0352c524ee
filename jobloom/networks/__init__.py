"""Graph analytics jobs over postings, skills and positions."""
