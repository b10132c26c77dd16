"""Functions that build the study's result tables from job outputs."""
