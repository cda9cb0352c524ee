"""Machine learning models for imputing missing values and discovering structure in job postings."""
