"""Models trained on the album-tag graph."""
