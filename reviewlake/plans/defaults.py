"""Default input and output paths, relative to the default file system's working directory."""

ARCHIVE_DIR = "archive"
LAKE_DIR = "lake"
TABLE_NAME = "reviews"
EXTRACTS_DIR = "extracts"
SENTIMENT_DIR = "sentiment"
RECOMMENDATIONS_DIR = "recommendations"

# Artefact subdirectories within the sentiment directory.
MODEL_DIR = "model"
TEXT_PREPARATION_DIR = "text-preparation"
