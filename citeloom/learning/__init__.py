"""Models trained on titles and citations."""
