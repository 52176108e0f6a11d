"""Models trained on historical events and persisted for scoring new ones."""
