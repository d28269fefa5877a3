"""Models trained on tracks and encounters."""
