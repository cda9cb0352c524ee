"""Dashboard queries for skills, companies and postings by job title."""
