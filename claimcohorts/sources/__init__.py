"""Reading the study's inputs, and storing and publishing its results."""
