"""Reading, cleaning, ingesting, exporting and writing the project's tables."""
