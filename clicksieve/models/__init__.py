"""Models trained on clickstream and catalogue data."""
