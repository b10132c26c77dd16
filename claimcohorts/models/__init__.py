"""Statistical models and record linkage over the cohorts."""
