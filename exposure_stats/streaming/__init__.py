"""The estimators kept current while the reading register arrives as a stream of files."""
