"""Multi-stage training and inference pipelines, from input paths to persisted results."""
