"""The study's jobs: from source tables to delivery and infant cohorts."""
