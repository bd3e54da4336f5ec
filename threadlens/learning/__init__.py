"""Models trained on the archive: sentiment, categories, topics and engagement."""
